-- uses: training_orders
SELECT order_id, revenue::DOUBLE AS revenue, cogs::DOUBLE AS cogs, profit::DOUBLE AS profit, units,
       n_products, total_discount::DOUBLE AS total_discount, margin_pct
FROM training_orders
