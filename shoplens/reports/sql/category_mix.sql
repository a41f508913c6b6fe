-- uses: costed_lines
SELECT *, coalesce(revenue_pct >= avg(revenue_pct) OVER (), false) AS high_share,
       coalesce(avg_margin_pct >= avg(avg_margin_pct) OVER (), false) AS high_margin
FROM (SELECT category, sum(net)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units,
             count(DISTINCT product_id) AS n_products,
             avg(100 * (unit_price - unit_cost)::DOUBLE / nullif(unit_price, 0)) AS avg_margin_pct,
             100 * sum(net)::DOUBLE / nullif(sum(sum(net)) OVER (), 0) AS revenue_pct
      FROM costed_lines
      WHERE category IS NOT NULL
      GROUP BY category)
