-- uses: training_days
WITH kept AS (
    SELECT row_number() OVER (ORDER BY day) AS i, revenue::DOUBLE AS revenue, visits
    FROM training_days
    JOIN (SELECT traffic_date AS day, sum(sessions)::DOUBLE AS visits FROM web_traffic GROUP BY ALL)
         USING (day)
    WHERE revenue > 0 AND visits > 0
), pairs AS (
    SELECT t.i - r.i AS lag_days, t.visits, r.revenue
    FROM kept r JOIN kept t ON t.i BETWEEN r.i - 30 AND r.i + 30
), lags AS (
    SELECT lag_days::INT AS lag_days, count(revenue) AS n_pairs,
           CASE WHEN min(visits) < max(visits) AND min(revenue) < max(revenue)
                THEN corr(visits, revenue) END AS correlation
    FROM range(-30, 31) AS every (lag_days) LEFT JOIN pairs USING (lag_days)
    GROUP BY lag_days
)
SELECT *,
       correlation IS NOT NULL
       AND row_number() OVER (ORDER BY round(correlation, 9) DESC, lag_days) = 1 AS is_best
FROM lags
