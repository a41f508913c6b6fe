WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets,
           count(DISTINCT order_id) OVER () AS n
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b, count(*) / a.n AS support,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * a.n / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.n
HAVING count(*) >= 3
