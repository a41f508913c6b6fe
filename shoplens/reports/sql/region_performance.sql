-- uses: order_amounts
SELECT *
FROM (SELECT region, count(*) AS n_orders, coalesce(sum(amount), 0)::DOUBLE AS revenue
      FROM order_amounts JOIN postal_areas USING (zip)
      WHERE region IS NOT NULL
      GROUP BY region)
LEFT JOIN (SELECT region, avg(delivery_date - ship_date) AS avg_delivery_days
           FROM shipments JOIN shop_orders USING (order_id) JOIN postal_areas USING (zip)
           GROUP BY region) USING (region)
