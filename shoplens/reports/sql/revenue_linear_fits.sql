-- uses: training_days
SELECT predictor, count(*) AS n_days,
       CASE WHEN min(x) < max(x) THEN regr_slope(revenue, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(revenue, x) END AS intercept
FROM training_days UNPIVOT (x FOR predictor IN (n_orders, items_sold))
WHERE revenue > 0
GROUP BY predictor
