-- uses: costed_lines
WITH ranked AS (
    SELECT product_id, category, segment, sum(net) AS earned, sum(sum(net)) OVER () AS whole,
           sum(sum(net)) OVER w AS held, row_number() OVER w AS revenue_rank, count(*) OVER () AS n
    FROM costed_lines
    GROUP BY product_id, category, segment
    WINDOW w AS (ORDER BY sum(net) DESC, product_id)
)
SELECT product_id, category, segment, earned::DOUBLE AS revenue, revenue_rank,
       100 * revenue_rank / n AS rank_pct, 100 * held::DOUBLE / nullif(whole, 0) AS cumulative_pct,
       abc_class, 100 * count(*) OVER c / n AS class_product_pct,
       100 * (sum(earned) OVER c)::DOUBLE / nullif(whole, 0) AS class_revenue_pct
FROM (SELECT *, CASE WHEN whole = 0 THEN 'C'
                     WHEN sign(whole) * (100 * held - 80 * whole) <= 0 THEN 'A'
                     WHEN sign(whole) * (100 * held - 95 * whole) <= 0 THEN 'B'
                     ELSE 'C' END AS abc_class
      FROM ranked)
WINDOW c AS (PARTITION BY abc_class)
