-- uses: training_days
SELECT order_date, revenue,
       q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
       revenue NOT BETWEEN round(lower_bound, 7) AND round(upper_bound, 7) AS is_iqr_outlier,
       (revenue - mean) / nullif(deviation, 0) AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_z_outlier
FROM (SELECT *, quantile_cont(revenue, 0.25) OVER () AS q1,
             quantile_cont(revenue, 0.75) OVER () AS q3,
             avg(revenue) OVER () AS mean, stddev_pop(revenue) OVER () AS deviation
      FROM (SELECT day AS order_date, revenue::DOUBLE AS revenue FROM training_days)
      WHERE revenue > 0)
