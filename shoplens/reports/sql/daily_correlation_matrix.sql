-- uses: training_days
WITH measures AS (
    SELECT day, revenue, cogs, profit, items_sold, n_orders, avg_discount, promo_rate, aov,
           CASE WHEN revenue > 0 THEN 100 * profit::DOUBLE / revenue ELSE 0 END AS margin_pct,
           (SELECT coalesce(sum(sessions), 0) FROM web_traffic
            WHERE traffic_date = day) AS total_visits,
           isodow(day) - 1 AS dow, month(day) AS month, (isodow(day) > 5)::INT AS is_weekend
    FROM training_days
), cells AS (
    SELECT *
    FROM (UNPIVOT (SELECT day, COLUMNS(* EXCLUDE (day))::DOUBLE FROM measures)
          ON COLUMNS(* EXCLUDE (day)) INTO NAME measure VALUE x)
    QUALIFY min(x) OVER (PARTITION BY measure) < max(x) OVER (PARTITION BY measure)
)
SELECT a.measure AS measure_a, b.measure AS measure_b, corr(a.x, b.x) AS correlation
FROM cells a JOIN cells b USING (day)
GROUP BY ALL
