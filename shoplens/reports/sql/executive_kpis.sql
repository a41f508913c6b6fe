-- uses: order_amounts, daily_sales_ledger
SELECT *, least(greatest(revenue / 1e8, 0), 100) AS revenue_score, gross_margin_pct AS margin_score,
       CASE WHEN repeat_rate_pct IS NOT NULL THEN least(100, 3 * repeat_rate_pct)
       END AS retention_score,
       CASE WHEN return_rate_pct IS NOT NULL THEN greatest(0, 100 - 5 * return_rate_pct)
       END AS operations_score,
       CASE WHEN avg_delivery_days IS NOT NULL THEN greatest(0, 130 - 10 * avg_delivery_days)
       END AS delivery_score
FROM (SELECT coalesce(sum(amount), 0)::DOUBLE AS revenue, count(*) AS n_orders,
             count(DISTINCT customer_id) AS buyers, avg(amount) AS aov,
             (SELECT 100 * avg(gross_margin) FROM daily_sales_ledger) AS gross_margin_pct,
             100 * (SELECT count(*) FROM order_returns) / nullif(count(*), 0) AS return_rate_pct,
             (SELECT avg(delivery_date - ship_date) FROM shipments) AS avg_delivery_days,
             (SELECT median(delivery_date - ship_date) FROM shipments) AS median_delivery_days,
             (SELECT 100 * avg((n > 1)::INT)
              FROM (SELECT count(customer_id) AS n FROM shop_orders GROUP BY customer_id)
              WHERE n > 0) AS repeat_rate_pct
      FROM order_amounts)
