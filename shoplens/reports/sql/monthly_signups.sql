WITH signed AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS month_start
    FROM customers c
    WHERE signup_date <= DATE '2021-12-31'
      AND EXISTS (FROM shop_orders o
                  WHERE o.customer_id = c.customer_id AND order_date <= DATE '2021-12-31')
), months AS (
    SELECT month_start, count(customer_id) AS signups
    FROM (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
                 AS month_start
          FROM signed)
    LEFT JOIN signed USING (month_start)
    GROUP BY month_start
)
SELECT *, (signups + lag(signups) OVER w + lag(signups, 2) OVER w) / 3 AS ma_3
FROM months
WINDOW w AS (ORDER BY month_start)
