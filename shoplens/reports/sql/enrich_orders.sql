-- uses: order_amounts
SELECT order_id, order_date, customer_id, order_status, amount::DOUBLE AS total_amount,
       date_trunc('month', order_date)::DATE AS order_month,
       quarter(order_date)::INT AS order_quarter, year(order_date)::INT AS order_year,
       (isodow(order_date) - 1)::INT AS day_of_week,
       coalesce(isodow(order_date) > 5, false)::INT AS is_weekend,
       coalesce(order_status = 'delivered', false)::INT AS is_delivered,
       region, district, (delivery_date - ship_date)::INT AS delivery_time
FROM order_amounts
LEFT JOIN postal_areas USING (zip)
LEFT JOIN (SELECT DISTINCT * FROM shipments) USING (order_id)
