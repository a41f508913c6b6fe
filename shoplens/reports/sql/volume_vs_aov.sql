-- uses: order_amounts
SELECT *,
       CASE WHEN var_pop(n_orders) OVER () > 0 THEN regr_slope(aov, n_orders) OVER () END AS slope,
       CASE WHEN var_pop(n_orders) OVER () > 0 THEN regr_intercept(aov, n_orders) OVER ()
       END AS intercept
FROM (SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS n_orders,
             coalesce(sum(amount), 0)::DOUBLE AS revenue, revenue / n_orders AS aov
      FROM order_amounts
      WHERE order_date IS NOT NULL
      GROUP BY month_start)
