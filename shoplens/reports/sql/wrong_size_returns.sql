SELECT size, coalesce(sum(return_quantity), 0)::BIGINT AS returned_units
FROM order_returns JOIN products USING (product_id)
WHERE return_reason ILIKE '%size%' AND size IS NOT NULL
GROUP BY size
