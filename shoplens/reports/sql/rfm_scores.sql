-- uses: training_orders
WITH measured AS (
    SELECT customer_id, (DATE '2021-12-31' - max(order_date))::INT AS recency,
           count(*) AS frequency, coalesce(sum(revenue), 0) AS monetary
    FROM shop_orders LEFT JOIN training_orders USING (order_id)
    WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31' AND customer_id IS NOT NULL
    GROUP BY customer_id
), ranked AS (
    SELECT *, quantile_cont(recency, [0, 0.25, 0.5, 0.75, 1]) OVER () AS edges,
           row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
           row_number() OVER (ORDER BY monetary, customer_id) AS m_rank, count(*) OVER () AS n
    FROM measured
)
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
       CASE WHEN list_unique(edges) < 5 THEN 1 WHEN recency > edges[4] THEN 1
            WHEN recency > edges[3] THEN 2 WHEN recency > edges[2] THEN 3 ELSE 4 END AS r_score,
       greatest(1, ceil(4 * (f_rank - 1) / nullif(n - 1, 0)))::INT AS f_score,
       greatest(1, ceil(4 * (m_rank - 1) / nullif(n - 1, 0)))::INT AS m_score,
       r_score + f_score + m_score AS rfm_score,
       CASE WHEN rfm_score >= 10 THEN 'Champions' WHEN rfm_score >= 8 THEN 'Loyal'
            WHEN rfm_score >= 6 THEN 'Potential' WHEN rfm_score >= 4 THEN 'At Risk'
            ELSE 'Lost' END AS segment
FROM ranked
