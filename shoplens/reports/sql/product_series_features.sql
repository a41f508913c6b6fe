-- The weighted means are in closed form, which stays within range for about 2,400 days.
-- uses: training_lines
WITH days AS (
    SELECT product_id, day, day - first_day AS age, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM (SELECT product_id, min(order_date) AS first_day,
                 unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
                 AS day
          FROM training_lines
          GROUP BY product_id)
    LEFT JOIN (SELECT *, order_date AS day FROM training_lines) USING (product_id, day)
    GROUP BY ALL
), counts AS (
    SELECT product_id AS counted, snapshot_date, sum(stock_on_hand)::BIGINT AS stock
    FROM inventory
    GROUP BY ALL
)
SELECT product_id, day AS feature_date, revenue, units,
       lag(revenue, 1) OVER w AS revenue_lag_1, lag(revenue, 7) OVER w AS revenue_lag_7,
       lag(revenue, 30) OVER w AS revenue_lag_30, lag(revenue, 365) OVER w AS revenue_lag_365,
       avg(revenue) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS revenue_ma_7,
       avg(revenue) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS revenue_ma_30,
       stddev_samp(revenue) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS revenue_std_30,
       pow(6 / 8, age - 1) * sum(if(age = 0, 1, 2 / 8) * revenue / pow(6 / 8, age)) OVER past
       AS revenue_ewm_7,
       pow(29 / 31, age - 1) * sum(if(age = 0, 1, 2 / 31) * revenue / pow(29 / 31, age)) OVER past
       AS revenue_ewm_30,
       coalesce(stock, 0) AS stock_lag1
FROM days ASOF LEFT JOIN counts ON product_id = counted AND day > snapshot_date
WINDOW w AS (PARTITION BY product_id ORDER BY day),
       past AS (PARTITION BY product_id ORDER BY day
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
