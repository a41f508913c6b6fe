-- uses: training_lines
SELECT scope, promo_id IS NOT NULL AS has_promo, count(*) AS n_lines,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY scope) AS line_pct,
       count(DISTINCT order_id) AS n_orders, count(promo_id_2) AS second_promo_lines,
       sum(quantity)::BIGINT AS units, avg(quantity) AS avg_quantity,
       sum(earned)::DOUBLE AS revenue, avg(earned) AS avg_revenue,
       coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount,
       avg(discount_amount) AS avg_discount, coalesce(sum(earned - cost), 0)::DOUBLE AS profit
FROM (SELECT 'delivered' AS scope, revenue AS earned, * FROM training_lines
      UNION ALL
      SELECT 'all', net, * FROM costed_lines)
GROUP BY scope, has_promo
