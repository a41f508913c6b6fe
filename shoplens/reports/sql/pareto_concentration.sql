-- uses: training_lines
WITH ranked AS (
    SELECT sum(revenue) AS earned, sum(sum(revenue)) OVER () AS whole,
           sum(sum(revenue)) OVER (ORDER BY sum(revenue) DESC, product_id) AS held
    FROM training_lines
    GROUP BY product_id
)
SELECT count(*) AS products_sold, coalesce(sum(earned), 0)::DOUBLE AS total_revenue,
       count(*) FILTER (core) AS core_products,
       coalesce(sum(earned) FILTER (core), 0)::DOUBLE AS core_revenue,
       100 * avg(core::INT) AS core_product_pct
FROM (SELECT *, whole <> 0 AND sign(whole) * (5 * held - 4 * whole) <= 0 AS core FROM ranked)
