WITH goods AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(28, 4)) AS revenue,
           coalesce(sum(discount_amount), 0) AS discounts,
           coalesce(sum(quantity * cogs::DECIMAL(28, 4)), 0) AS cogs
    FROM (SELECT DISTINCT ON (order_id, line_no) * FROM order_items)
    LEFT JOIN products USING (product_id)
    GROUP BY order_id
), refunded AS (
    SELECT order_id, sum(refund_amount) AS refund
    FROM (SELECT DISTINCT ON (return_id) * FROM order_returns)
    GROUP BY order_id
)
SELECT order_id, order_date, revenue, discounts, cogs, coalesce(shipping_fee, 0) AS shipping,
       coalesce(refund, 0) AS refunds, revenue - cogs - shipping - refunds AS contribution,
       CASE WHEN contribution >= 0 THEN NULL WHEN revenue + discounts < cogs THEN 'pricing'
            WHEN revenue < cogs THEN 'promotion' WHEN revenue < cogs + shipping THEN 'shipping'
            ELSE 'returns' END AS loss_cause
FROM shop_orders
JOIN goods USING (order_id)
LEFT JOIN (SELECT DISTINCT ON (order_id) * FROM shipments) USING (order_id)
LEFT JOIN refunded USING (order_id)
WHERE order_status IN ('shipped', 'delivered', 'returned')
