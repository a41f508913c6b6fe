-- uses: price_elasticity
SELECT category, d AS discount_pct, e AS elasticity, m AS base_margin_pct, e * d AS order_lift_pct,
       100 * ((1 + e * d / 100) * (1 - d / 100) - 1) AS revenue_change_pct, m - d AS new_margin_pct,
       100 * ((1 + e * d / 100) * (m - d) / nullif(m, 0) - 1) AS profit_change_pct,
       CASE WHEN profit_change_pct > 0 THEN 'good' WHEN profit_change_pct > -20 THEN 'risky'
            WHEN profit_change_pct IS NOT NULL THEN 'loss' END AS verdict
FROM (SELECT category, signed_margin AS m, unnest([5, 10, 15, 20]) AS d,
             (SELECT avg(elasticity) FROM price_elasticity p WHERE p.category = l.category) AS e
      FROM discount_levels l
      WHERE discount_level = 0)
