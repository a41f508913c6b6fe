-- uses: training_days, inventory_snapshots
WITH days AS (
    SELECT day, coalesce(inv_total_stock, 0) AS stock,
           (SELECT coalesce(sum(sessions), 0)::BIGINT FROM web_traffic
            WHERE traffic_date = day) AS visits,
           (SELECT count(*) FROM promotions WHERE day BETWEEN start_date AND end_date) AS running
    FROM training_days ASOF LEFT JOIN inventory_snapshots ON day >= snapshot_date
)
SELECT day AS feature_date,
       lag(visits, 1) OVER w AS web_visits_lag_1, lag(visits, 3) OVER w AS web_visits_lag_3,
       avg(visits) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS web_visits_ma_7,
       avg(visits) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS web_visits_ma_14,
       avg(visits) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS web_visits_ma_30,
       web_visits_ma_7 / nullif(web_visits_ma_30, 0) AS web_trend_ratio,
       running AS n_active_promos, lag(running) OVER w AS n_active_promos_lag1,
       lag(stock) OVER w AS total_stock_lag1,
       avg(stock) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS stock_ma_7
FROM days
WINDOW w AS (ORDER BY day)
