-- uses: table_rows, flag_order_anomalies, merge_cart_lines, repair_signup_dates
-- uses: inventory_health, daily_sales_ledger
WITH records (table_name, record) AS (
    FROM table_rows
    WHERE table_name NOT IN ('shop_orders', 'order_items', 'customers', 'inventory', 'promotions')
    UNION ALL SELECT 'shop_orders', to_json(t) FROM flag_order_anomalies t
    UNION ALL SELECT 'order_items', to_json(t) FROM merge_cart_lines t
    UNION ALL SELECT 'customers', to_json(t) FROM repair_signup_dates t
    UNION ALL SELECT 'inventory', to_json(t) FROM inventory_health t
    UNION ALL SELECT 'daily_sales', to_json(t)
              FROM (SELECT * EXCLUDE (month_start, gross_margin) FROM daily_sales_ledger) t
    UNION ALL SELECT 'promotions', to_json(t)
              FROM (SELECT * REPLACE (coalesce(applicable_category, 'All Categories')
                                      AS applicable_category) FROM promotions) t
), cells AS (
    SELECT table_name, key AS column_name, nullif(value ->> '$', '') AS cell,
           CASE WHEN key LIKE '%\_date%' ESCAPE '\' THEN 'date'
                WHEN type = 'VARCHAR' THEN 'text'
                WHEN key <> 'zip' AND NOT ends_with(key, '_id') THEN 'amount' END AS kind
    FROM records, json_each(record)
)
SELECT table_name, column_name, count(*) AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       (sum(length(cell)) FILTER (kind = 'text'))::BIGINT AS text_length,
       sum(try_cast(cell AS DOUBLE)) FILTER (kind = 'amount') AS number_sum,
       min(try_cast(cell AS DATE)) FILTER (kind = 'date') AS min_date,
       max(try_cast(cell AS DATE)) FILTER (kind = 'date') AS max_date
FROM cells
GROUP BY table_name, column_name
