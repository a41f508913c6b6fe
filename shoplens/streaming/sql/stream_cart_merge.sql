SELECT order_id, product_id, count(*) AS source_rows, sum(quantity)::BIGINT AS quantity,
       first(unit_price ORDER BY line_no)::DOUBLE AS unit_price,
       coalesce(sum(discount_amount), 0)::DOUBLE AS discount_amount,
       first(promo_id ORDER BY line_no) FILTER (promo_id IS NOT NULL) AS promo_id,
       first(promo_id_2 ORDER BY line_no) FILTER (promo_id_2 IS NOT NULL) AS promo_id_2
FROM order_items
GROUP BY order_id, product_id
