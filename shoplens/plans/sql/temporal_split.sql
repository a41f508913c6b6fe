WITH dated (table_name, day) AS (
    SELECT 'shop_orders', order_date FROM shop_orders
    UNION ALL SELECT 'order_items', order_date FROM order_items JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'payments', order_date FROM payments JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'shipments', order_date FROM shipments JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'web_traffic', traffic_date FROM web_traffic
    UNION ALL SELECT 'inventory', snapshot_date FROM inventory
)
SELECT table_name, 'train' AS split_name, count(*) FILTER (in_train) AS row_count,
       min(day) FILTER (in_train) AS first_date, max(day) FILTER (in_train) AS last_date
FROM (SELECT *, day <= DATE '2021-12-31' AS in_train FROM dated)
GROUP BY table_name
UNION ALL
SELECT 'customers', 'train', count(*), min(signup_date), max(signup_date)
FROM customers
SEMI JOIN (FROM shop_orders WHERE order_date <= DATE '2021-12-31') USING (customer_id)
UNION ALL
SELECT 'shop_orders', 'validation', count(*), min(order_date), max(order_date)
FROM shop_orders
WHERE order_date >= DATE '2022-01-01'
