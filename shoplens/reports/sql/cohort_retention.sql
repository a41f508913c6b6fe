-- uses: order_amounts
WITH cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset,
           count(DISTINCT customer_id) AS active_customers
    FROM (SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
                    AS cohort_month
          FROM order_amounts
          WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL)
    GROUP BY ALL
)
SELECT c.*, start.active_customers AS cohort_size,
       100 * c.active_customers / start.active_customers AS retention_pct,
       c.cohort_month IN (SELECT DISTINCT cohort_month FROM cells ORDER BY 1 DESC LIMIT 12)
       AS is_recent_cohort
FROM cells c JOIN cells start ON start.cohort_month = c.cohort_month AND start.month_offset = 0
