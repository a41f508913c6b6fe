-- uses: order_amounts, shop_days, repair_signup_dates
WITH prepared (table_name, row_count, control_total) AS (
    SELECT 'orders', count(*), sum(amount)::DOUBLE FROM order_amounts
    UNION ALL
    SELECT 'orders_delivered', count(*), sum(amount)::DOUBLE
    FROM order_amounts
    WHERE order_status = 'delivered'
    UNION ALL SELECT 'order_items', count(*), sum(net)::DOUBLE FROM costed_lines
    UNION ALL SELECT 'daily_sales', count(*), sum(revenue)::DOUBLE FROM shop_days
    UNION ALL SELECT 'shipments', count(*), sum(delivery_date - ship_date)::DOUBLE FROM shipments
    UNION ALL
    SELECT 'customers', count(*), count(*) FILTER (signup_date <> signup_date_original)
    FROM repair_signup_dates
)
SELECT table_name, row_count, coalesce(control_total, 0) AS control_total FROM prepared
