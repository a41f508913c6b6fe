-- uses: costed_lines
WITH scoped AS (
    SELECT r.*, unnest(['total', 'category:' || category]) AS scope
    FROM order_returns r LEFT JOIN products USING (product_id)
)
SELECT *
FROM (SELECT scope, count(*) AS return_count, coalesce(sum(net), 0)::DOUBLE AS value_lost
      FROM scoped LEFT JOIN costed_lines USING (order_id, product_id)
      GROUP BY scope)
JOIN (SELECT scope, count(*) AS return_rows, median(return_quantity::DOUBLE) AS median_quantity,
             avg(refund_amount) AS avg_refund
      FROM scoped
      GROUP BY scope) USING (scope)
