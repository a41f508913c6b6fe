-- uses: transaction_master, returns_enriched, reviews_enriched
WITH events AS (
    SELECT 'line' AS kind, product_id, region, age_group, quantity FROM transaction_master
    UNION ALL BY NAME
    SELECT 'return' AS kind, product_id, region, age_group,
           return_quantity, refund_amount, return_reason
    FROM returns_enriched
    UNION ALL BY NAME
    SELECT 'review' AS kind, product_id, region, age_group, rating FROM reviews_enriched
), labelled AS (
    SELECT *, count(return_reason) OVER (PARTITION BY dimension, label, return_reason) AS votes
    FROM (SELECT * REPLACE (product_id::VARCHAR AS product_id) FROM events)
         UNPIVOT (label FOR dimension IN (product_id, region, age_group))
)
SELECT dimension, label,
       count(*) FILTER (kind = 'line') AS n_lines,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       count(*) FILTER (kind = 'return') AS n_returns,
       coalesce(sum(return_quantity), 0)::BIGINT AS returned_units,
       coalesce(sum(refund_amount), 0)::DOUBLE AS refunds,
       count(*) FILTER (kind = 'review') AS n_reviews,
       n_returns / nullif(n_lines, 0) AS return_rate,
       first(return_reason ORDER BY votes DESC, return_reason) AS top_return_reason,
       avg(rating) AS avg_rating
FROM labelled
GROUP BY dimension, label
