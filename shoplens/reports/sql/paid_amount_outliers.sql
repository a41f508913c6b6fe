-- uses: order_amounts
WITH fences AS (
    SELECT quantile_cont(amount::DOUBLE, 0.25) AS q1, quantile_cont(amount::DOUBLE, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 7) AS lower_fence,
           round(q3 + 1.5 * (q3 - q1), 7) AS upper_fence
    FROM order_amounts
)
SELECT order_id, order_date, customer_id, order_status, amount::DOUBLE AS total_amount,
       if(total_amount < lower_fence, 'low', 'high') AS side, lower_fence, upper_fence
FROM order_amounts, fences
WHERE amount::DOUBLE NOT BETWEEN lower_fence AND upper_fence
