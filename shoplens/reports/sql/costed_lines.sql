-- Every order line with its order, if known, and its product's labels and cost.
SELECT i.*, o.order_date, o.customer_id, o.zip, o.order_status, p.category, p.segment,
       p.cogs AS unit_cost,
       i.quantity::DECIMAL(19, 0) * i.unit_price AS revenue,
       i.quantity::DECIMAL(19, 0) * p.cogs AS cost,
       revenue - cost AS profit,
       revenue - coalesce(i.discount_amount, 0) AS net
FROM order_items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN products p ON p.product_id = i.product_id
