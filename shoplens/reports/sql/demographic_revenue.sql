-- uses: training_lines
SELECT dimension, label, sum(gross)::DOUBLE AS revenue,
       100 * revenue / nullif(sum(sum(gross)) OVER (PARTITION BY dimension), 0) AS revenue_pct
FROM (SELECT gender, age_group, revenue AS gross
      FROM training_lines JOIN customers USING (customer_id))
UNPIVOT (label FOR dimension IN (gender, age_group))
GROUP BY dimension, label
