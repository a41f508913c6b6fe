-- uses: costed_lines
SELECT order_date AS sales_date, sum(revenue) AS revenue, coalesce(sum(cost), 0) AS cogs
FROM costed_lines
WHERE order_date IS NOT NULL
GROUP BY order_date
