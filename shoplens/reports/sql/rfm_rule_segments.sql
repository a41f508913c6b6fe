-- uses: order_amounts
WITH measured AS (
    SELECT customer_id,
           ((SELECT max(order_date) FROM shop_orders) - max(order_date))::INT AS recency,
           count(*) AS frequency, coalesce(sum(amount), 0)::DOUBLE AS monetary
    FROM order_amounts
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING count(order_date) > 0
)
SELECT customer_id, recency, frequency, monetary,
       CASE WHEN list_unique(r) < 5 THEN 1 WHEN recency > r[4] THEN 1 WHEN recency > r[3] THEN 2
            WHEN recency > r[2] THEN 3 ELSE 4 END AS r_score,
       coalesce([1, 2, 3, 3][frequency], 4) AS f_score,
       CASE WHEN list_unique(m) < 5 THEN 1 WHEN monetary > m[4] THEN 4 WHEN monetary > m[3] THEN 3
            WHEN monetary > m[2] THEN 2 ELSE 1 END AS m_score,
       concat(r_score, f_score, m_score) AS rfm_code,
       CASE WHEN least(r_score, f_score, m_score) >= 3 THEN 'Champions'
            WHEN r_score >= 3 AND f_score >= 2 THEN 'Loyal Customers'
            WHEN r_score >= 3 THEN 'Recent/New' WHEN f_score >= 3 THEN 'At Risk'
            ELSE 'Hibernating / Lost' END AS segment
FROM (SELECT *, quantile_cont(recency, [0, 0.25, 0.5, 0.75, 1]) OVER () AS r,
             quantile_cont(monetary, [0, 0.25, 0.5, 0.75, 1]) OVER () AS m
      FROM measured)
