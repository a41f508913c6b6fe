SELECT return_date, coalesce(category, 'Unknown') AS category, count(*) AS n_returns,
       coalesce(sum(return_quantity), 0)::BIGINT AS returned_units,
       coalesce(sum(refund_amount), 0)::DOUBLE AS refund_amount
FROM (SELECT DISTINCT * FROM order_returns) LEFT JOIN products USING (product_id)
WHERE return_date IS NOT NULL
GROUP BY 1, 2
