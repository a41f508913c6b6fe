-- uses: delivered_cohort_retention
SELECT month_offset, count(*) AS n_cohorts, avg(retention_pct) / 100 AS avg_retention
FROM delivered_cohort_retention
WHERE month_offset <= 12
GROUP BY month_offset
