-- uses: rfm_scores, rfm_rule_segments
SELECT scheme, segment, count(*) AS n_customers, avg(recency) AS avg_recency,
       avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
       sum(monetary) AS total_monetary,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY scheme) AS customer_pct,
       100 * sum(monetary) / nullif(sum(sum(monetary)) OVER (PARTITION BY scheme), 0) AS revenue_pct
FROM (SELECT 'score' AS scheme, * FROM rfm_scores
      UNION ALL BY NAME
      SELECT 'rule' AS scheme, * FROM rfm_rule_segments)
GROUP BY scheme, segment
