-- uses: costed_lines
WITH order_details AS (
    SELECT o.order_id, o.payment_method AS order_payment_method, device_type, order_source,
           signup_date AS customer_signup_date, gender, age_group, acquisition_channel,
           city, region, district
    FROM shop_orders o
    LEFT JOIN postal_areas USING (zip)
    LEFT JOIN customers USING (customer_id)
), settlement AS (
    SELECT order_id, payment_value::DOUBLE AS payment_value, installments, ship_date, delivery_date,
           shipping_fee::DOUBLE AS shipping_fee
    FROM shop_orders
    LEFT JOIN payments USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM shipments) USING (order_id)
)
SELECT l.order_id, line_no, product_id, quantity, unit_price::DOUBLE AS unit_price,
       discount_amount::DOUBLE AS discount_amount, l.promo_id, promo_id_2,
       order_date, customer_id, zip, order_status, order_details.* EXCLUDE (order_id),
       product_name, l.category, l.segment, size, color, price::DOUBLE AS list_price,
       cogs::DOUBLE AS cogs, settlement.* EXCLUDE (order_id),
       main.promo_name AS promo1_name, main.promo_type AS promo1_type,
       main.discount_value AS promo1_discount_value,
       stacked.promo_name AS promo2_name, stacked.promo_type AS promo2_type,
       stacked.discount_value AS promo2_discount_value,
       revenue::DOUBLE AS line_revenue, cost::DOUBLE AS line_cogs, profit::DOUBLE AS gross_profit,
       if(revenue > 0, profit::DOUBLE / revenue, 0) AS gross_margin,
       (ship_date - order_date)::INT AS processing_days,
       (delivery_date - ship_date)::INT AS delivery_days,
       year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       quarter(order_date)::INT AS order_quarter, (isodow(order_date) % 7)::INT AS order_dow
FROM costed_lines l
LEFT JOIN products USING (product_id)
LEFT JOIN order_details USING (order_id)
LEFT JOIN settlement USING (order_id)
LEFT JOIN promotions main ON main.promo_id = l.promo_id
LEFT JOIN promotions stacked ON stacked.promo_id = l.promo_id_2
