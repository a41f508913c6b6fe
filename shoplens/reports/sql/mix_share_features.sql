-- uses: training_days
WITH sold AS (
    SELECT order_date AS day, prefix, prefix || replace(lower(label), ' ', '_') AS feature, revenue
    FROM training_lines
    UNPIVOT (label FOR prefix IN (category AS cat_share_, segment AS seg_share_))
), grid AS (
    SELECT prefix, feature, unnest((SELECT list(day) FROM training_days)) AS day
    FROM sold
    GROUP BY prefix, feature
)
SELECT day AS feature_date, feature,
       avg(coalesce(part, 0)::DOUBLE / nullif(whole, 0)) OVER (
           PARTITION BY feature ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS value
FROM grid
LEFT JOIN (SELECT day, feature, sum(revenue) AS part FROM sold GROUP BY ALL) USING (day, feature)
LEFT JOIN (SELECT day, prefix, sum(revenue) AS whole FROM sold GROUP BY ALL) USING (day, prefix)
