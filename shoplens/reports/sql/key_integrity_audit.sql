WITH primary_keys (table_name, column_name, id) AS (
    SELECT 'products', 'product_id', product_id::VARCHAR FROM products
    UNION ALL SELECT 'customers', 'customer_id', customer_id::VARCHAR FROM customers
    UNION ALL SELECT 'shop_orders', 'order_id', order_id::VARCHAR FROM shop_orders
    UNION ALL SELECT 'payments', 'order_id', order_id::VARCHAR FROM payments
    UNION ALL SELECT 'postal_areas', 'zip', zip::VARCHAR FROM postal_areas
    UNION ALL SELECT 'order_returns', 'return_id', return_id FROM order_returns
    UNION ALL SELECT 'reviews', 'review_id', review_id FROM reviews
), foreign_keys (table_name, column_name, parent, id) AS (
    SELECT 'shop_orders', 'customer_id', 'customers', customer_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'product_id', 'products', product_id FROM order_items
    UNION ALL SELECT 'order_items', 'order_id', 'shop_orders', order_id FROM order_items
    UNION ALL SELECT 'payments', 'order_id', 'shop_orders', order_id FROM payments
    UNION ALL SELECT 'order_returns', 'order_id', 'shop_orders', order_id FROM order_returns
    UNION ALL SELECT 'reviews', 'order_id', 'shop_orders', order_id FROM reviews
)
SELECT 'primary' AS check_type, table_name, column_name, sum(n)::BIGINT AS row_count,
       count(*) FILTER (n > 1) AS bad_keys, sum(n - 1)::BIGINT AS bad_rows
FROM (SELECT *, count(*) AS n FROM primary_keys GROUP BY ALL)
GROUP BY table_name, column_name
UNION ALL
SELECT 'foreign', f.table_name, f.column_name, count(*),
       count(DISTINCT f.id) FILTER (p.id IS NULL), count(f.id) FILTER (p.id IS NULL)
FROM foreign_keys f
LEFT JOIN primary_keys p ON p.table_name = f.parent AND p.id = f.id::VARCHAR
GROUP BY f.table_name, f.column_name
