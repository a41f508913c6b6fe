-- The days from each dated order of a known customer to their next one.
SELECT (lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - order_date)::INT
       AS gap_days
FROM shop_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY gap_days IS NOT NULL
