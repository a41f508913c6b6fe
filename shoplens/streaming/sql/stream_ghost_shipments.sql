SELECT DISTINCT coalesce(o.order_id, s.order_id) AS order_id,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order'
            WHEN s.order_id IS NULL AND order_status IN ('shipped', 'delivered', 'returned')
            THEN 'ghost_shipment'
            WHEN ship_date < order_date THEN 'shipped_before_order' END AS anomaly,
       order_date, ship_date
FROM shop_orders o FULL JOIN shipments s ON s.order_id = o.order_id
WHERE anomaly IS NOT NULL
