-- The rows of all tables, each as a JSON record.
SELECT 'products' AS table_name, to_json(t) AS record FROM products t
UNION ALL SELECT 'customers', to_json(t) FROM customers t
UNION ALL SELECT 'promotions', to_json(t) FROM promotions t
UNION ALL SELECT 'postal_areas', to_json(t) FROM postal_areas t
UNION ALL SELECT 'shop_orders', to_json(t) FROM shop_orders t
UNION ALL SELECT 'order_items', to_json(t) FROM order_items t
UNION ALL SELECT 'payments', to_json(t) FROM payments t
UNION ALL SELECT 'shipments', to_json(t) FROM shipments t
UNION ALL SELECT 'order_returns', to_json(t) FROM order_returns t
UNION ALL SELECT 'reviews', to_json(t) FROM reviews t
UNION ALL SELECT 'inventory', to_json(t) FROM inventory t
UNION ALL SELECT 'web_traffic', to_json(t) FROM web_traffic t
