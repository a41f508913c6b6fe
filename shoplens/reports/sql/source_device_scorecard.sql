-- uses: order_amounts
SELECT *, 100 * revenue / nullif(sum(revenue) OVER d, 0) AS revenue_pct,
       CASE WHEN dimension = 'device_type' THEN NULL
            WHEN aov >= avg(aov) OVER d AND n_orders >= avg(n_orders) OVER d THEN 'Stars'
            WHEN aov >= avg(aov) OVER d THEN 'Growth'
            WHEN n_orders >= avg(n_orders) OVER d THEN 'Cash Cow'
            ELSE 'Review' END AS quadrant
FROM (SELECT dimension, label, count(*) AS n_orders, avg(amount) AS aov,
             coalesce(sum(amount), 0)::DOUBLE AS revenue
      FROM order_amounts UNPIVOT (label FOR dimension IN (order_source, device_type))
      GROUP BY dimension, label)
WINDOW d AS (PARTITION BY dimension)
