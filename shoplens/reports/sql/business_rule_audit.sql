-- uses: flag_order_anomalies, stream_cart_merge
WITH findings (rule_name, violations, table_rows) AS (
    SELECT 'order_before_signup', count(*) FILTER (order_date < signup_date), count(*)
    FROM shop_orders LEFT JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'unrefunded_cancellation', count(*) FILTER (is_unrefunded = 1), count(*)
    FROM flag_order_anomalies
    UNION ALL
    SELECT 'ghost_return', count(*) FILTER (missing_return_data = 1), count(*)
    FROM flag_order_anomalies
    UNION ALL
    SELECT 'ghost_delivery', count(*) FILTER (ghost_shipment = 1 AND order_status <> 'returned'),
           count(*)
    FROM flag_order_anomalies
    UNION ALL
    SELECT 'invalid_order_date', count(*) - count(order_date), count(*) FROM shop_orders
    UNION ALL
    SELECT 'split_cart_line', count(*) FILTER (source_rows > 1), (SELECT count(*) FROM order_items)
    FROM stream_cart_merge
    UNION ALL
    SELECT 'cost_not_below_price', count(*) FILTER (cogs >= price), count(*) FROM products
    UNION ALL
    SELECT 'bounce_rate_out_of_range', count(*) FILTER (bounce_rate NOT BETWEEN 0 AND 1), count(*)
    FROM web_traffic
)
SELECT *, 100 * violations / nullif(table_rows, 0) AS violation_pct FROM findings
