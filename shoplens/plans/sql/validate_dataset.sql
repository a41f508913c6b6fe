-- Checks that restate a cleaning rule are 0 on the cleaned layer by that rule's definition.
-- uses: clean_dataset, business_rule_audit, inventory_health
WITH touched AS (
    SELECT map(list(rule_name), list(rows_touched)) AS n,
           (SELECT count(*) FROM order_items ANTI JOIN shop_orders USING (order_id)) AS orphans,
           (SELECT count(*) FROM stream_cart_merge ANTI JOIN shop_orders USING (order_id))
           AS merged_orphans,
           (SELECT map(list(rule_name), list(violations)) FROM business_rule_audit) AS breaches,
           (SELECT count(signup_date) FROM customers) AS signups,
           (SELECT count(*) FROM inventory_health
            WHERE inventory_health_index NOT BETWEEN 0 AND 100) AS off_scale
    FROM clean_dataset
), checks AS (
    SELECT checks.*
    FROM touched, LATERAL (VALUES
        ('I.1a', true, n['is_unrefunded'], NULL),
        ('I.1b', false, 0, NULL),
        ('I.2a', true, n['missing_return_data'], NULL),
        ('I.2b', false, 0, NULL),
        ('I.3a', true, n['is_loss_leader_day'], NULL),
        ('I.3b', false, 0, NULL),
        ('II.1a', true, n['ghost_shipment'], NULL),
        ('II.1b', false, 0, NULL),
        ('II.2a', true, n['inventory_health_index'], NULL),
        ('II.2b', false, off_scale, NULL),
        ('II.2c', true, n['dual_flag_anomaly'], NULL),
        ('III.1a', false, 0, breaches['order_before_signup']),
        ('III.1b', true, signups, NULL),
        ('III.2', false, 0, breaches['split_cart_line']),
        ('III.3', false, 0, n['applicable_category']),
        ('IV.1', false, (n['cart_merge'] = 0)::INT, 1),
        ('IV.2', false, 0, NULL),
        ('IV.3', false, merged_orphans, orphans)
    ) AS checks (check_id, expects_rows, cleaned, raw)
)
SELECT layer, check_id, value, coalesce((value > 0) = expects_rows, false) AS passed
FROM checks UNPIVOT INCLUDE NULLS (value FOR layer IN (cleaned, raw))
