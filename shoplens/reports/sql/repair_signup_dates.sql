SELECT c.customer_id, c.zip,
       coalesce((SELECT min(order_date) FROM shop_orders o
                 WHERE o.customer_id = c.customer_id AND o.order_date < c.signup_date),
                c.signup_date) AS signup_date,
       gender, age_group, acquisition_channel, c.signup_date AS signup_date_original
FROM customers c
