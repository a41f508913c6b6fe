-- uses: costed_lines, order_amounts
SELECT count(*) AS n_customers, count(DISTINCT acquisition_channel) AS n_channels,
       (SELECT avg(sessions) FROM web_traffic) AS avg_sessions,
       (SELECT avg(bounce_rate) FROM web_traffic) AS avg_bounce_rate,
       (SELECT count(*) FROM products) AS n_products,
       (SELECT count(DISTINCT category) FROM products) AS n_categories,
       (SELECT coalesce(sum(net), 0)::DOUBLE FROM costed_lines) AS net_revenue,
       (SELECT avg(100 * (unit_price - unit_cost)::DOUBLE / nullif(unit_price, 0))
        FROM costed_lines) AS avg_unit_margin_pct,
       (SELECT count(*) FROM shop_orders) AS n_orders,
       (SELECT 100 * avg((order_status IS NOT DISTINCT FROM 'returned')::INT)
        FROM shop_orders) AS returned_order_pct,
       (SELECT avg(delivery_date - ship_date) FROM shipments) AS avg_delivery_days,
       (SELECT avg(rating) FROM reviews) AS avg_rating,
       100 * (SELECT count(*)
              FROM (SELECT 1 FROM shop_orders GROUP BY customer_id HAVING count(customer_id) > 1))
       / nullif(count(*), 0) AS repeat_customer_pct,
       (SELECT coalesce(sum(amount), 0)::DOUBLE FROM order_amounts)
       / nullif(count(*), 0) AS avg_lifetime_value
FROM customers
