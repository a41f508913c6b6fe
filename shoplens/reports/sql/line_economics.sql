-- uses: costed_lines
SELECT order_id, line_no, product_id, net::DOUBLE AS item_revenue,
       (net - cost)::DOUBLE AS item_profit,
       coalesce(discount_amount, 0)::DOUBLE / nullif(revenue, 0) AS discount_rate,
       coalesce(discount_amount > 0, false)::INT AS is_discounted
FROM costed_lines
