-- uses: order_amounts
WITH paid AS (
    SELECT sum(amount)::DOUBLE AS revenue, nullif(count(*), 0) AS n_orders FROM order_amounts
), slow AS (
    SELECT order_id FROM shipments
    QUALIFY delivery_date - ship_date > median(delivery_date - ship_date) OVER ()
), spends AS (
    SELECT spend, quantile_cont(spend, [0.2, 0.5, 0.8]) OVER () AS p
    FROM (SELECT coalesce(sum(amount), 0)::DOUBLE AS spend FROM order_amounts
          WHERE order_status = 'delivered' AND customer_id IS NOT NULL
          GROUP BY customer_id)
), laggards AS (
    SELECT product_id FROM order_items GROUP BY product_id
    QUALIFY sum(quantity) <= round(quantile_cont(sum(quantity)::DOUBLE, 0.2) OVER (), 7)
), large AS (
    SELECT amount FROM order_amounts
    QUALIFY amount >= round(quantile_cont(amount::DOUBLE, 0.75) OVER (), 7)
), sized (initiative, reach, impact) AS (
    SELECT 'size_guide', avg(coalesce(return_reason ILIKE '%size%', false)::INT),
           (sum(refund_amount) FILTER (return_reason ILIKE '%size%'))::DOUBLE
    FROM order_returns
    UNION ALL
    SELECT 'logistics', (SELECT count(*) FROM slow) / nullif(count(*), 0),
           0.05 * (SELECT revenue FROM paid)
    FROM shipments
    UNION ALL
    SELECT 'loyalty', avg(chosen::INT), 0.15 * sum(spend) FILTER (chosen)
    FROM (SELECT spend, spend > round(p[3], 7) AS chosen FROM spends)
    UNION ALL
    SELECT 'win_back', avg(chosen::INT), 0.1 * sum(spend) FILTER (chosen)
    FROM (SELECT spend, spend > round(p[1], 7) AND spend <= round(p[2], 7) AS chosen FROM spends)
    UNION ALL
    SELECT 'fewer_vouchers', avg((promo_id IS NOT NULL)::INT), 0.3 * sum(discount_amount)::DOUBLE
    FROM order_items
    UNION ALL
    SELECT 'cross_sell', 0.5, 0.03 * revenue FROM paid
    UNION ALL
    SELECT 'landing_pages', avg(bounce_rate), 0.1 * avg(bounce_rate) * (SELECT revenue FROM paid)
    FROM web_traffic
    UNION ALL
    SELECT 'drop_slow_products', count(*) / (SELECT nullif(count(*), 0) FROM products),
           sum(cogs)::DOUBLE
    FROM laggards LEFT JOIN products USING (product_id)
    UNION ALL
    SELECT 'instalments', count(*) / (SELECT n_orders FROM paid), 0.1 * sum(amount)::DOUBLE
    FROM large
    UNION ALL
    SELECT 'delivery_target', count(*) / (SELECT n_orders FROM paid), sum(amount)::DOUBLE
    FROM slow JOIN order_amounts USING (order_id)
)
SELECT initiative, coalesce(reach, 0) AS reach, coalesce(impact, 0) AS impact FROM sized
