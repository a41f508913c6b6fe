SELECT o.* EXCLUDE (loaded_at),
       coalesce(order_status = 'cancelled'
                AND EXISTS (FROM payments p WHERE p.order_id = o.order_id)
                AND NOT EXISTS (FROM order_returns r WHERE r.order_id = o.order_id),
                false)::INT AS is_unrefunded,
       coalesce(order_status = 'returned'
                AND NOT EXISTS (FROM order_returns r WHERE r.order_id = o.order_id),
                false)::INT AS missing_return_data,
       coalesce(order_status IN ('shipped', 'delivered', 'returned')
                AND NOT EXISTS (FROM shipments s WHERE s.order_id = o.order_id),
                false)::INT AS ghost_shipment
FROM shop_orders o
