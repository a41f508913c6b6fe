WITH counts AS (
    SELECT * FROM inventory JOIN products USING (product_id)
    WHERE size IS NOT NULL AND color IS NOT NULL
), grid AS (
    SELECT size, unnest((SELECT list(DISTINCT color) FROM counts)) AS color
    FROM counts GROUP BY size
)
SELECT size, color, count(product_id) AS n_snapshots,
       CASE WHEN n_snapshots = 0 THEN 0 ELSE avg(sell_through_rate) END AS avg_sell_through,
       CASE WHEN n_snapshots = 0 THEN 0 ELSE avg(stockout_flag) END AS stockout_rate
FROM grid LEFT JOIN counts USING (size, color)
GROUP BY size, color
