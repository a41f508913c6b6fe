-- uses: training_days
WITH first_purchases AS (
    SELECT order_date AS day, avg(is_first::INT) AS first_share
    FROM (SELECT order_date,
                 customer_id IS NOT NULL
                 AND order_date = min(order_date) OVER (PARTITION BY customer_id) AS is_first
          FROM training_lines)
    GROUP BY order_date
), days AS (
    SELECT *, (SELECT count(*) FROM customers WHERE signup_date = day) AS signups
    FROM training_days LEFT JOIN first_purchases USING (day)
)
SELECT day AS feature_date, avg(avg_price) OVER w7 AS avg_price_sold_ma7,
       avg(promo_rate) OVER w7 AS promo_rate_ma_7, avg(promo_rate) OVER w30 AS promo_rate_ma_30,
       avg(n_customers) OVER w7 AS active_customers_ma_7,
       avg(n_customers) OVER w30 AS active_customers_ma_30,
       avg(signups) OVER w7 AS new_signups_ma_7, avg(signups) OVER w30 AS new_signups_ma_30,
       avg(coalesce(first_share, 0)) OVER w7 AS new_customer_ratio_ma7
FROM days
WINDOW w7 AS (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w30 AS (ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
