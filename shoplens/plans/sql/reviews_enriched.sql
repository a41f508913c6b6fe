SELECT reviews.*, order_date, device_type, order_source, gender, age_group, region, city,
       product_name, category, segment, size, color,
       (review_date - order_date)::INT AS days_to_review
FROM reviews
LEFT JOIN products USING (product_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN (shop_orders LEFT JOIN postal_areas USING (zip)) USING (order_id)
