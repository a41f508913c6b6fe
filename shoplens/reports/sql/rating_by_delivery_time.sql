SELECT (delivery_date - ship_date)::INT AS delivery_days, count(rating) AS n_ratings,
       avg(rating) AS avg_rating
FROM shipments JOIN reviews USING (order_id)
WHERE delivery_days BETWEEN 0 AND 30
GROUP BY delivery_days
HAVING n_ratings >= 5
