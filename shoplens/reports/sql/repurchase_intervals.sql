-- uses: order_gaps
SELECT gap_days, count(*) AS n_gaps, (SELECT count(*) FROM order_gaps) AS total_gaps,
       (SELECT 100 * avg((gap_days <= 90)::INT) FROM order_gaps) AS within_90_pct
FROM order_gaps
WHERE gap_days <= 365
GROUP BY gap_days
