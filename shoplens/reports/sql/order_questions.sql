-- uses: order_gaps, costed_lines
WITH candidates (question, answer, number, value) AS (
    SELECT 'median_order_gap', NULL::VARCHAR, 0, median(gap_days::DOUBLE) FROM order_gaps
    UNION ALL
    SELECT 'top_age_group', age_group, 0, count(*) / count(DISTINCT customer_id)
    FROM customers JOIN shop_orders USING (customer_id)
    WHERE age_group IS NOT NULL
    GROUP BY age_group
    UNION ALL
    SELECT 'top_revenue_region', region, 0, sum(net)::DOUBLE
    FROM costed_lines JOIN postal_areas USING (zip)
    WHERE order_status <> 'cancelled'
    GROUP BY region
    UNION ALL
    SELECT 'top_cancelled_payment_method', payment_method, 0, count(*)
    FROM shop_orders
    WHERE order_status = 'cancelled'
    GROUP BY payment_method
    UNION ALL
    SELECT 'top_installment_plan', installments::VARCHAR, installments, avg(payment_value)
    FROM payments
    GROUP BY installments
)
SELECT question, answer, value
FROM (SELECT unnest(['median_order_gap', 'top_age_group', 'top_revenue_region',
                     'top_cancelled_payment_method', 'top_installment_plan']) AS question)
LEFT JOIN (FROM candidates WHERE value IS NOT NULL) USING (question)
QUALIFY row_number() OVER (PARTITION BY question ORDER BY value DESC, number, answer) = 1
