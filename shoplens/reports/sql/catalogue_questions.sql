WITH candidates (question, answer, value) AS (
    SELECT 'top_margin_segment', segment, avg((price - cogs)::DOUBLE / nullif(price, 0))
    FROM products
    GROUP BY segment
    UNION ALL
    SELECT 'top_return_reason', return_reason, count(*)
    FROM order_returns JOIN products USING (product_id)
    WHERE category = 'Streetwear'
    GROUP BY return_reason
    UNION ALL
    SELECT 'lowest_bounce_source', traffic_source, avg(bounce_rate) FROM web_traffic GROUP BY ALL
    UNION ALL
    SELECT 'promo_line_share', NULL, 100 * avg((promo_id IS NOT NULL)::INT) FROM order_items
    UNION ALL
    SELECT 'top_return_rate_size', size, returned / sold
    FROM (SELECT size, count(*) AS returned FROM order_returns JOIN products USING (product_id)
          GROUP BY size)
    JOIN (SELECT size, count(*) AS sold FROM order_items JOIN products USING (product_id)
          GROUP BY size) USING (size)
    WHERE size IN ('S', 'M', 'L', 'XL')
)
SELECT question, answer, value
FROM (VALUES ('top_margin_segment', 1), ('top_return_reason', 1), ('lowest_bounce_source', -1),
             ('promo_line_share', 1), ('top_return_rate_size', 1)) AS asked (question, direction)
LEFT JOIN (FROM candidates WHERE value IS NOT NULL) USING (question)
QUALIFY row_number() OVER (PARTITION BY question ORDER BY direction * value DESC, answer) = 1
