-- uses: training_lines
SELECT order_id, sum(revenue) AS revenue, coalesce(sum(cost), 0) AS cogs,
       coalesce(sum(profit), 0) AS profit, sum(quantity)::BIGINT AS units,
       count(DISTINCT product_id) AS n_products,
       coalesce(sum(discount_amount), 0) AS total_discount,
       100 * coalesce(sum(profit), 0)::DOUBLE / nullif(sum(revenue), 0) AS margin_pct
FROM training_lines
GROUP BY order_id
