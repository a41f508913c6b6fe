-- uses: training_lines
WITH early AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, order_status
    FROM shop_orders
    WHERE order_date <= DATE '2021-12-31'
)
SELECT month_start, count(order_status) AS n_orders,
       100 * avg((order_status = 'cancelled')::INT) AS cancelled_pct,
       100 * avg((order_status = 'returned')::INT) AS returned_pct,
       (SELECT 100 * avg((promo_id IS NOT NULL)::INT) FROM training_lines
        WHERE date_trunc('month', order_date) = month_start) AS promo_line_pct,
       (SELECT (round_even(1000 * count(*) FILTER (order_status = 'cancelled') / count(*), 0)
                + round_even(1000 * count(*) FILTER (order_status = 'returned') / count(*), 0)) / 10
        FROM early) AS overall_lost_pct
FROM early
GROUP BY month_start
