SELECT product_id, category, segment, price::DOUBLE AS price, cogs::DOUBLE AS cogs,
       (price - cogs)::DOUBLE AS margin,
       100 * (price - cogs)::DOUBLE / nullif(price, 0) AS margin_pct
FROM products
