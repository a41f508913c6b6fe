WITH spans (step, days) AS (
    SELECT 'order_to_ship', ship_date - order_date FROM shipments JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'ship_to_delivery', delivery_date - ship_date FROM shipments
    UNION ALL
    SELECT 'order_to_return', return_date - order_date
    FROM order_returns JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_to_review', review_date - order_date
    FROM reviews JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT unnest(['order_to_ship', 'ship_to_delivery', 'order_to_return', 'order_to_review']), NULL
)
SELECT step, count(days) AS measured, count(*) FILTER (days < 0) AS out_of_order,
       avg(days) AS mean_days, median(days::DOUBLE) AS median_days, max(days)::INT AS max_days
FROM spans
GROUP BY step
