-- uses: training_lines
SELECT day,
       coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(cost), 0) AS cogs,
       coalesce(sum(profit), 0) AS profit,
       coalesce(sum(quantity), 0)::BIGINT AS items_sold,
       count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_id) AS n_customers,
       coalesce(avg(discount_amount), 0) AS avg_discount,
       coalesce(sum(discount_amount), 0) AS total_discount,
       coalesce(count(promo_id) / nullif(count(order_id), 0), 0) AS promo_rate,
       coalesce(sum(revenue)::DOUBLE / count(DISTINCT order_id), 0) AS aov,
       coalesce(sum(quantity) / count(DISTINCT order_id), 0) AS items_per_order,
       coalesce(avg(unit_price), 0) AS avg_price
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
      FROM training_lines)
LEFT JOIN training_lines ON order_date = day
GROUP BY day
