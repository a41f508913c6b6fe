-- uses: training_days
SELECT day AS feature_date, revenue::DOUBLE AS revenue, cogs::DOUBLE AS cogs,
       profit::DOUBLE AS profit, items_sold, n_orders, n_customers, avg_discount,
       total_discount::DOUBLE AS total_discount, promo_rate, aov, items_per_order
FROM training_days
