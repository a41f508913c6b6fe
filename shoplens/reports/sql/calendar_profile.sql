-- uses: training_days
WITH slots AS (
    SELECT dimension, slot::INT AS slot, count(*) AS n_days, avg(revenue) AS avg_revenue
    FROM (SELECT revenue, isodow(day) - 1 AS day_of_week, day(day) AS day_of_month,
                 (day(day) - 1) // 7 + 1 AS week_of_month
          FROM training_days)
    UNPIVOT (slot FOR dimension IN (day_of_week, day_of_month, week_of_month))
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (d ORDER BY avg_revenue DESC, slot) = 1 AS is_best,
       row_number() OVER (d ORDER BY avg_revenue, slot) = 1 AS is_worst,
       max(avg_revenue) OVER d / nullif(min(avg_revenue) OVER d, 0) AS best_to_worst
FROM slots
WINDOW d AS (PARTITION BY dimension)
