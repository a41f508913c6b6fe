SELECT speed_band, band_order, count(order_id) AS n_orders, avg(shipping_fee) AS avg_fee
FROM (VALUES ('Fast', 1, 0, 2), ('Normal', 2, 3, 5), ('Slow', 3, 6, 10), ('Very Slow', 4, 11, 100))
     AS bands (speed_band, band_order, low, high)
LEFT JOIN (SELECT DISTINCT order_id, delivery_date - ship_date AS days, shipping_fee
           FROM shipments JOIN shop_orders USING (order_id) JOIN postal_areas USING (zip)
           WHERE region IS NOT NULL) ON days BETWEEN low AND high
GROUP BY speed_band, band_order
