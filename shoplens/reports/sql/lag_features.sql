-- uses: daily_base_features
SELECT feature_date,
       lag(revenue, 1) OVER w AS revenue_lag_1,
       lag(revenue, 2) OVER w AS revenue_lag_2,
       lag(revenue, 3) OVER w AS revenue_lag_3,
       lag(revenue, 7) OVER w AS revenue_lag_7,
       lag(revenue, 14) OVER w AS revenue_lag_14,
       lag(revenue, 21) OVER w AS revenue_lag_21,
       lag(revenue, 28) OVER w AS revenue_lag_28,
       lag(revenue, 30) OVER w AS revenue_lag_30,
       lag(revenue, 60) OVER w AS revenue_lag_60,
       lag(revenue, 90) OVER w AS revenue_lag_90,
       lag(revenue, 365) OVER w AS revenue_lag_365,
       lag(n_orders, 1) OVER w AS n_orders_lag_1,
       lag(n_orders, 2) OVER w AS n_orders_lag_2,
       lag(n_orders, 3) OVER w AS n_orders_lag_3,
       lag(n_orders, 7) OVER w AS n_orders_lag_7,
       lag(n_orders, 14) OVER w AS n_orders_lag_14,
       lag(n_orders, 21) OVER w AS n_orders_lag_21,
       lag(n_orders, 28) OVER w AS n_orders_lag_28,
       lag(n_orders, 30) OVER w AS n_orders_lag_30,
       lag(n_orders, 60) OVER w AS n_orders_lag_60,
       lag(n_orders, 90) OVER w AS n_orders_lag_90,
       lag(n_orders, 365) OVER w AS n_orders_lag_365,
       lag(items_sold, 1) OVER w AS items_sold_lag_1,
       lag(items_sold, 2) OVER w AS items_sold_lag_2,
       lag(items_sold, 3) OVER w AS items_sold_lag_3,
       lag(items_sold, 7) OVER w AS items_sold_lag_7,
       lag(items_sold, 14) OVER w AS items_sold_lag_14,
       lag(items_sold, 21) OVER w AS items_sold_lag_21,
       lag(items_sold, 28) OVER w AS items_sold_lag_28,
       lag(items_sold, 30) OVER w AS items_sold_lag_30,
       lag(items_sold, 60) OVER w AS items_sold_lag_60,
       lag(items_sold, 90) OVER w AS items_sold_lag_90,
       lag(items_sold, 365) OVER w AS items_sold_lag_365,
       lag(aov, 1) OVER w AS aov_lag_1,
       lag(aov, 2) OVER w AS aov_lag_2,
       lag(aov, 3) OVER w AS aov_lag_3,
       lag(aov, 7) OVER w AS aov_lag_7,
       lag(aov, 14) OVER w AS aov_lag_14,
       lag(aov, 21) OVER w AS aov_lag_21,
       lag(aov, 28) OVER w AS aov_lag_28,
       lag(aov, 30) OVER w AS aov_lag_30,
       lag(aov, 60) OVER w AS aov_lag_60,
       lag(aov, 90) OVER w AS aov_lag_90,
       lag(aov, 365) OVER w AS aov_lag_365,
       revenue_lag_7 AS revenue_same_dow_last_week,
       revenue_lag_30 AS revenue_same_dom_last_month,
       revenue_lag_365 AS revenue_same_day_last_year,
       revenue - revenue_lag_1 AS revenue_diff_1,
       revenue - revenue_lag_7 AS revenue_diff_7,
       revenue - revenue_lag_30 AS revenue_diff_30,
       revenue / nullif(revenue_lag_1, 0) - 1 AS revenue_pct_change_1,
       revenue / nullif(revenue_lag_7, 0) - 1 AS revenue_pct_change_7
FROM daily_base_features
WINDOW w AS (ORDER BY feature_date)
