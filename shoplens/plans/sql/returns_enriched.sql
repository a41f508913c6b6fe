SELECT r.* REPLACE (refund_amount::DOUBLE AS refund_amount),
       order_date, customer_id, order_status, device_type, order_source, gender, age_group,
       region, city, product_name, category, segment, size, color, price::DOUBLE AS list_price,
       cogs::DOUBLE AS cogs, (return_date - order_date)::INT AS days_to_return
FROM order_returns r
LEFT JOIN products USING (product_id)
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN postal_areas USING (zip)
LEFT JOIN customers USING (customer_id)
