-- uses: training_days
WITH periods AS (
    SELECT grain, date_trunc(grain, day)::DATE AS period_start, sum(revenue)::DOUBLE AS revenue,
           sum(cogs)::DOUBLE AS cogs, sum(profit)::DOUBLE AS profit,
           sum(items_sold)::BIGINT AS items_sold, sum(n_orders)::BIGINT AS n_orders
    FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM training_days)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN grain = 'day' AND count(*) OVER c30 = 30 THEN avg(revenue) OVER c30
       END AS centered_ma_30,
       CASE WHEN grain = 'day' AND count(*) OVER c90 = 90 THEN avg(revenue) OVER c90
       END AS centered_ma_90,
       CASE WHEN grain = 'month' AND count(*) OVER t3 = 3 THEN avg(revenue) OVER t3 END AS ma_3,
       CASE WHEN grain = 'year' THEN 100 * (revenue / nullif(lag(revenue) OVER w, 0) - 1)
       END AS growth_pct
FROM periods
WINDOW w AS (PARTITION BY grain ORDER BY period_start),
       c30 AS (PARTITION BY grain ORDER BY period_start ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING),
       c90 AS (PARTITION BY grain ORDER BY period_start ROWS BETWEEN 45 PRECEDING AND 44 FOLLOWING),
       t3 AS (PARTITION BY grain ORDER BY period_start ROWS 2 PRECEDING)
