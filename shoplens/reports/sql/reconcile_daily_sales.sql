-- uses: costed_lines, order_amounts
WITH paid AS (
    SELECT order_date AS sales_date, sum(amount) AS paid
    FROM order_amounts
    WHERE order_date IS NOT NULL
    GROUP BY order_date
), sold AS (
    SELECT order_date AS sales_date, sum(revenue) AS gross, sum(net) AS net, sum(cost) AS cost
    FROM costed_lines
    GROUP BY order_date
)
SELECT sales_date, revenue::DOUBLE AS reported_revenue, cogs::DOUBLE AS reported_cogs,
       coalesce(gross, 0)::DOUBLE AS gross_revenue, coalesce(net, 0)::DOUBLE AS net_revenue,
       coalesce(cost, 0)::DOUBLE AS line_cogs, coalesce(paid, 0)::DOUBLE AS paid_revenue,
       (revenue - coalesce(gross, 0))::DOUBLE AS revenue_gap,
       (cogs - coalesce(cost, 0))::DOUBLE AS cogs_gap,
       CASE WHEN revenue IS NULL OR cogs IS NULL THEN 'unreported'
            WHEN abs(revenue_gap) <= 0.01 AND abs(cogs_gap) <= 0.01 THEN 'matched'
            ELSE 'differs' END AS status
FROM reported_sales FULL JOIN paid USING (sales_date) LEFT JOIN sold USING (sales_date)
