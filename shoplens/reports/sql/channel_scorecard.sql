-- uses: order_amounts
SELECT acquisition_channel, count(DISTINCT customer_id) AS buyers, count(*) / buyers AS avg_orders,
       coalesce(sum(amount), 0)::DOUBLE / buyers AS avg_spend,
       coalesce(sum(amount), 0)::DOUBLE AS revenue,
       100 * revenue / nullif(sum(sum(amount)) OVER (), 0) AS revenue_pct
FROM customers JOIN order_amounts USING (customer_id)
WHERE acquisition_channel IS NOT NULL
GROUP BY acquisition_channel
