-- uses: shop_days
SELECT 'transaction_master' AS mart, count(*) AS row_count,
       count(DISTINCT order_id) AS unique_orders,
       count(DISTINCT product_id) AS unique_products,
       count(DISTINCT customer_id) AS unique_customers,
       min(order_date) AS min_date, max(order_date) AS max_date
FROM costed_lines
UNION ALL BY NAME
SELECT 'returns_enriched' AS mart, count(*) AS row_count, count(DISTINCT order_id) AS unique_orders
FROM order_returns
UNION ALL BY NAME
SELECT 'reviews_enriched' AS mart, count(*) AS row_count,
       round(100 * sum(rating) / count(rating)) / 100 AS avg_rating
FROM reviews
UNION ALL BY NAME
SELECT 'daily_summary' AS mart, count(*) AS row_count, min(sales_date) AS min_date,
       max(sales_date) AS max_date, round(sum(revenue))::DOUBLE AS total_revenue
FROM shop_days
