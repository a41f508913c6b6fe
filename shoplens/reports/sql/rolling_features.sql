-- uses: daily_base_features
SELECT feature_date,
       avg(revenue) OVER w3 AS revenue_ma_3,
       stddev_samp(revenue) OVER w3 AS revenue_std_3,
       min(revenue) OVER w3 AS revenue_min_3,
       max(revenue) OVER w3 AS revenue_max_3,
       avg(revenue) OVER w7 AS revenue_ma_7,
       stddev_samp(revenue) OVER w7 AS revenue_std_7,
       min(revenue) OVER w7 AS revenue_min_7,
       max(revenue) OVER w7 AS revenue_max_7,
       avg(revenue) OVER w14 AS revenue_ma_14,
       stddev_samp(revenue) OVER w14 AS revenue_std_14,
       min(revenue) OVER w14 AS revenue_min_14,
       max(revenue) OVER w14 AS revenue_max_14,
       avg(revenue) OVER w30 AS revenue_ma_30,
       stddev_samp(revenue) OVER w30 AS revenue_std_30,
       min(revenue) OVER w30 AS revenue_min_30,
       max(revenue) OVER w30 AS revenue_max_30,
       avg(revenue) OVER w60 AS revenue_ma_60,
       stddev_samp(revenue) OVER w60 AS revenue_std_60,
       min(revenue) OVER w60 AS revenue_min_60,
       max(revenue) OVER w60 AS revenue_max_60,
       avg(revenue) OVER w90 AS revenue_ma_90,
       stddev_samp(revenue) OVER w90 AS revenue_std_90,
       min(revenue) OVER w90 AS revenue_min_90,
       max(revenue) OVER w90 AS revenue_max_90,
       avg(n_orders) OVER w3 AS n_orders_ma_3,
       stddev_samp(n_orders) OVER w3 AS n_orders_std_3,
       avg(n_orders) OVER w7 AS n_orders_ma_7,
       stddev_samp(n_orders) OVER w7 AS n_orders_std_7,
       avg(n_orders) OVER w14 AS n_orders_ma_14,
       stddev_samp(n_orders) OVER w14 AS n_orders_std_14,
       avg(n_orders) OVER w30 AS n_orders_ma_30,
       stddev_samp(n_orders) OVER w30 AS n_orders_std_30,
       avg(n_orders) OVER w60 AS n_orders_ma_60,
       stddev_samp(n_orders) OVER w60 AS n_orders_std_60,
       avg(n_orders) OVER w90 AS n_orders_ma_90,
       stddev_samp(n_orders) OVER w90 AS n_orders_std_90,
       avg(items_sold) OVER w3 AS items_sold_ma_3,
       stddev_samp(items_sold) OVER w3 AS items_sold_std_3,
       avg(items_sold) OVER w7 AS items_sold_ma_7,
       stddev_samp(items_sold) OVER w7 AS items_sold_std_7,
       avg(items_sold) OVER w14 AS items_sold_ma_14,
       stddev_samp(items_sold) OVER w14 AS items_sold_std_14,
       avg(items_sold) OVER w30 AS items_sold_ma_30,
       stddev_samp(items_sold) OVER w30 AS items_sold_std_30,
       avg(items_sold) OVER w60 AS items_sold_ma_60,
       stddev_samp(items_sold) OVER w60 AS items_sold_std_60,
       avg(items_sold) OVER w90 AS items_sold_ma_90,
       stddev_samp(items_sold) OVER w90 AS items_sold_std_90,
       avg(revenue) OVER past AS revenue_expanding_mean,
       list_reduce(list(revenue) OVER past, lambda y, x: y + (x - y) * 2 / 8) AS revenue_ewm_7,
       list_reduce(list(revenue) OVER past, lambda y, x: y + (x - y) * 2 / 31) AS revenue_ewm_30,
       revenue_std_30 / nullif(revenue_ma_30, 0) AS revenue_cv_30
FROM daily_base_features
WINDOW w3 AS (ORDER BY feature_date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w7 AS (ORDER BY feature_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (ORDER BY feature_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       w30 AS (ORDER BY feature_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
       w60 AS (ORDER BY feature_date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING),
       w90 AS (ORDER BY feature_date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING),
       past AS (ORDER BY feature_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
