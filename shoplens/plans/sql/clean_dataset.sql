-- uses: flag_order_anomalies, shop_days, repair_signup_dates
SELECT rule_name, count(*) AS rows_seen, sum(flagged)::BIGINT AS rows_touched
FROM flag_order_anomalies
UNPIVOT (flagged FOR rule_name IN (is_unrefunded, missing_return_data, ghost_shipment))
GROUP BY rule_name
UNION ALL
SELECT 'is_loss_leader_day', count(*), count(*) FILTER (revenue < cogs) FROM shop_days
UNION ALL
SELECT 'inventory_health_index', count(*), count(fill_rate + stockout_flag + overstock_flag)
FROM inventory
UNION ALL
SELECT 'dual_flag_anomaly', count(*), count(*) FILTER (stockout_flag = 1 AND overstock_flag = 1)
FROM inventory
UNION ALL
SELECT 'signup_date', count(*), count(*) FILTER (signup_date <> signup_date_original)
FROM repair_signup_dates
UNION ALL
SELECT 'cart_merge', count(*), count(*) FILTER (sharing > 1)
FROM (SELECT count(*) OVER (PARTITION BY order_id, product_id) AS sharing FROM order_items)
UNION ALL
SELECT 'applicable_category', count(*), count(*) - count(applicable_category) FROM promotions
