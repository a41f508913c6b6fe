-- uses: costed_lines
WITH months AS (
    SELECT series, date_trunc('month', order_date)::DATE AS month_start,
           sum(revenue)::DOUBLE AS revenue
    FROM (SELECT *, unnest(['total', 'category:' || category]) AS series FROM costed_lines)
    WHERE series IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), whole AS (
    SELECT series FROM months GROUP BY series
    HAVING count(*) >= 24 AND min(revenue) > 0
       AND count(*) = date_diff('month', min(month_start), max(month_start)) + 1
), trended AS (
    SELECT *,
           (sum(revenue) OVER (w ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) / 12
           + (lag(revenue, 6) OVER w + lead(revenue, 6) OVER w) / 24 AS trend
    FROM months JOIN whole USING (series)
    WINDOW w AS (PARTITION BY series ORDER BY month_start)
), factors AS (
    SELECT series, month(month_start) AS month,
           avg(revenue / trend) / avg(avg(revenue / trend)) OVER (PARTITION BY series) AS seasonal
    FROM trended
    GROUP BY series, month
)
SELECT t.*, seasonal, revenue / (trend * seasonal) AS residual
FROM trended t JOIN factors f ON f.series = t.series AND f.month = month(t.month_start)
