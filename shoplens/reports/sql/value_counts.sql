WITH labels AS (
    SELECT 'products' AS table_name, column_name, label
    FROM (UNPIVOT products ON category, segment, size INTO NAME column_name VALUE label)
    UNION ALL
    SELECT 'postal_areas', column_name, label
    FROM (UNPIVOT postal_areas ON region, city INTO NAME column_name VALUE label)
    UNION ALL
    SELECT 'shop_orders', column_name, label
    FROM (UNPIVOT shop_orders ON order_status, payment_method, device_type, order_source
          INTO NAME column_name VALUE label)
    UNION ALL
    SELECT 'order_returns', 'return_reason', return_reason FROM order_returns
    UNION ALL
    SELECT 'customers', 'age_group', coalesce(age_group, 'Unknown') FROM customers
)
SELECT table_name, column_name, label, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS pct
FROM labels
WHERE label IS NOT NULL
GROUP BY table_name, column_name, label
QUALIFY column_name <> 'city'
     OR row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) <= 10
