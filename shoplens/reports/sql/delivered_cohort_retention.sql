WITH dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER buyer)::DATE AS cohort_month
    FROM shop_orders
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_date <= DATE '2021-12-31'
    WINDOW buyer AS (PARTITION BY customer_id)
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           row_number() OVER (ORDER BY cohort_month DESC) <= 12 AS is_recent_cohort
    FROM dated
    GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       100 * active_customers / cohort_size AS retention_pct, is_recent_cohort
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size, is_recent_cohort
