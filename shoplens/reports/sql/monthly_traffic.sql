SELECT date_trunc('month', traffic_date)::DATE AS month_start,
       coalesce(sum(sessions), 0)::BIGINT AS sessions, avg(bounce_rate) AS avg_bounce_rate,
       avg(avg(bounce_rate)) OVER () AS overall_bounce_rate
FROM web_traffic
GROUP BY month_start
