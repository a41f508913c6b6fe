-- Every order with what was paid for it, or null.
SELECT o.*, p.payment_value AS amount
FROM shop_orders o
LEFT JOIN payments p ON p.order_id = o.order_id
