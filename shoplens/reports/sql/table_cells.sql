-- Every cell as text. A column of an empty table has one row that is not present.
-- uses: table_rows
SELECT table_name, column_name, lower(data_type) AS data_type, record IS NOT NULL AS present,
       record ->> column_name AS cell
FROM information_schema.columns
LEFT JOIN table_rows USING (table_name)
WHERE table_name IN ('products', 'customers', 'promotions', 'postal_areas', 'shop_orders',
                     'order_items', 'payments', 'shipments', 'order_returns', 'reviews',
                     'inventory', 'web_traffic')
