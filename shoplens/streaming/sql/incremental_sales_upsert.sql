-- uses: costed_lines
SELECT l.order_date AS sales_date, coalesce(category, 'Unknown') AS category,
       sum(revenue)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT l.customer_id) AS n_customers,
       greatest(date_trunc('month', max(loaded_at))::DATE, DATE '2022-09-01') AS last_batch
FROM costed_lines l JOIN shop_orders USING (order_id)
WHERE l.order_date IS NOT NULL
GROUP BY 1, 2
