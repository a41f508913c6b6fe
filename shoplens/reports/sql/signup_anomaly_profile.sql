WITH leads AS (
    SELECT min(order_date) - signup_date AS days
    FROM customers LEFT JOIN shop_orders USING (customer_id)
    GROUP BY customer_id, signup_date
), waits AS (
    SELECT greatest(days, 0) AS wait FROM leads WHERE days IS NOT NULL
), bins AS (
    SELECT low, span, unnest(range(CASE WHEN span > 0 THEN 50 WHEN span = 0 THEN 1 END)) AS bin
    FROM (SELECT min(wait) AS low, max(wait) - min(wait) AS span FROM waits)
)
SELECT bin::INT AS bin, low + span * bin / 50 AS bin_low, low + span * (bin + 1) / 50 AS bin_high,
       (SELECT count(*) FROM waits
        WHERE (wait - low) * 50 >= span * bin
          AND ((wait - low) * 50 < span * (bin + 1) OR bin = 49 OR span = 0)) AS n_customers,
       (SELECT 100 * count(*) FILTER (days < 0) / count(*) FROM leads) AS anomaly_pct
FROM bins
