-- uses: training_lines
WITH totals AS (
    SELECT dimension, label, sum(revenue)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units,
           count(DISTINCT order_id) AS n_orders, avg(unit_price) AS avg_unit_price,
           coalesce(sum(profit), 0)::DOUBLE AS profit
    FROM training_lines UNPIVOT (label FOR dimension IN (category, segment))
    GROUP BY dimension, label
)
SELECT *, coalesce(revenue_pct >= avg(revenue_pct) OVER d, false) AS high_share,
       coalesce(margin_pct >= avg(margin_pct) OVER d, false) AS high_margin
FROM (SELECT *,
             100 * revenue / nullif(sum(revenue) OVER (PARTITION BY dimension), 0) AS revenue_pct,
             100 * profit / nullif(revenue, 0) AS margin_pct
      FROM totals)
WINDOW d AS (PARTITION BY dimension)
