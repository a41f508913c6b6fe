SELECT order_date, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       count(*) FILTER (order_status = 'delivered') AS delivered_orders,
       count(*) FILTER (order_status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (order_status = 'returned') AS returned_orders,
       count(*) FILTER (order_status = 'shipped') AS shipped_orders,
       count(*) FILTER (order_status = 'pending') AS pending_orders,
       count(*) FILTER (loaded_at::DATE > order_date + 1) AS late_orders
FROM shop_orders
WHERE order_date IS NOT NULL
GROUP BY order_date
