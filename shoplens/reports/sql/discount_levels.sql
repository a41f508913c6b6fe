-- Delivered sales per category and percentage discount, 0 being none.
-- uses: costed_lines
SELECT category, coalesce(discount_value, 0) AS discount_level, count(*) AS n_lines,
       count(DISTINCT order_id) / count(DISTINCT order_date) AS demand, avg(profit) AS line_profit,
       100 * coalesce(sum(profit), 0)::DOUBLE / nullif(sum(revenue), 0) AS signed_margin,
       CASE WHEN sum(revenue) > 0 THEN signed_margin ELSE 0 END AS margin
FROM costed_lines LEFT JOIN promotions USING (promo_id)
WHERE order_status = 'delivered' AND order_date IS NOT NULL AND category IS NOT NULL
  AND (promo_id IS NULL OR promo_type = 'percentage')
GROUP BY category, discount_level
