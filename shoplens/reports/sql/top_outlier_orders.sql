-- uses: order_economics
WITH fenced AS (
    SELECT *, quantile_cont(revenue, 0.25) OVER () AS q1, quantile_cont(revenue, 0.75) OVER () AS q3
    FROM order_economics
)
SELECT order_id, (row_number() OVER (ORDER BY revenue DESC, order_id))::INT AS revenue_rank,
       revenue, units, total_discount, margin_pct, q3 + 1.5 * (q3 - q1) AS upper_bound,
       count(*) OVER () AS outlier_count
FROM fenced
WHERE revenue NOT BETWEEN round(q1 - 1.5 * (q3 - q1), 7) AND round(q3 + 1.5 * (q3 - q1), 7)
QUALIFY revenue_rank <= 10
