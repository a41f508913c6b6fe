-- All box plots, by subject and period.
-- uses: order_amounts, training_days
WITH observed (subject, period, x) AS (
    SELECT 'paid', 'all', amount::DOUBLE FROM order_amounts
    UNION ALL SELECT 'paid', strftime(order_date, '%Y'), amount::DOUBLE FROM order_amounts
    UNION ALL SELECT 'day', 'all', revenue::DOUBLE FROM training_days WHERE revenue > 0
    UNION ALL SELECT 'day', strftime(day, '%Y'), revenue::DOUBLE FROM training_days
), boxes AS (
    SELECT subject, period, quantile_cont(x, 0.25) AS q1, median(x) AS median,
           quantile_cont(x, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 7) AS low, round(q3 + 1.5 * (q3 - q1), 7) AS high
    FROM observed
    WHERE x IS NOT NULL
    GROUP BY subject, period
)
SELECT subject, period, count(x) AS n, avg(x) AS mean, q1, median, q3,
       min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
       count(*) FILTER (x < low) AS low_outliers, count(*) FILTER (x > high) AS high_outliers
FROM observed JOIN boxes USING (subject, period)
GROUP BY ALL
