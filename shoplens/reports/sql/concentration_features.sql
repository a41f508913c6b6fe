-- uses: training_lines, training_orders
WITH lines AS (
    SELECT order_date, customer_id, product_id, revenue,
           date_trunc('month', order_date)::DATE AS month
    FROM training_lines
), months AS (
    SELECT DISTINCT month FROM lines
), measured AS (
    SELECT month, customer_id, month - 1 - max(order_date) AS recency, count(*) AS frequency,
           coalesce(sum(revenue), 0) AS monetary
    FROM shop_orders LEFT JOIN training_orders USING (order_id) JOIN months ON order_date < month
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL
    GROUP BY month, customer_id
), ranked AS (
    SELECT *, quantile_cont(recency, [0, 0.25, 0.5, 0.75, 1]) OVER monthly AS edges,
           row_number() OVER (monthly ORDER BY frequency, customer_id) AS f_rank,
           row_number() OVER (monthly ORDER BY monetary, customer_id) AS m_rank,
           count(*) OVER monthly AS n
    FROM measured
    WINDOW monthly AS (PARTITION BY month)
), vips AS (
    SELECT month, customer_id, true AS is_vip
    FROM ranked
    WHERE CASE WHEN list_unique(edges) < 5 OR recency > edges[4] THEN 1
               WHEN recency > edges[3] THEN 2 WHEN recency > edges[2] THEN 3 ELSE 4 END
          + greatest(1, ceil(4 * (f_rank - 1) / nullif(n - 1, 0)))
          + greatest(1, ceil(4 * (m_rank - 1) / nullif(n - 1, 0))) >= 8
), earned AS (
    SELECT months.month, product_id, sum(revenue) AS own
    FROM lines JOIN months ON order_date < months.month
    GROUP BY ALL
), sellers AS (
    SELECT month, product_id, sum(own) OVER (PARTITION BY month) AS whole,
           sum(own) OVER (PARTITION BY month ORDER BY own DESC, product_id) AS held,
           whole <> 0 AND sign(whole) * (5 * held - 4 * whole) <= 0 AS is_top
    FROM earned
), shares AS (
    SELECT order_date,
           count(DISTINCT customer_id) FILTER (is_vip)
               / nullif(count(DISTINCT customer_id), 0) AS buyers,
           (sum(revenue) FILTER (is_vip))::DOUBLE / nullif(sum(revenue), 0) AS by_vips,
           (sum(revenue) FILTER (is_top))::DOUBLE / nullif(sum(revenue), 0) AS by_sellers
    FROM lines LEFT JOIN vips USING (month, customer_id) LEFT JOIN sellers USING (month, product_id)
    GROUP BY order_date
), gaps AS (
    SELECT order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM lines WHERE customer_id IS NOT NULL)
), days AS (
    SELECT order_date AS feature_date, coalesce(buyers, 0) AS vip_buyer_ratio,
           coalesce(by_vips, 0) AS vip_revenue_ratio, coalesce(by_sellers, 0) AS top_seller_ratio,
           coalesce(gap, 0) AS avg_recency
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
                   AS order_date
        FROM lines
    )
    LEFT JOIN shares USING (order_date)
    LEFT JOIN (SELECT order_date, avg(gap) AS gap FROM gaps GROUP BY order_date) USING (order_date)
)
SELECT *, avg(vip_buyer_ratio) OVER week AS vip_buyer_ratio_ma_7,
       avg(vip_revenue_ratio) OVER week AS vip_revenue_ratio_ma_7,
       avg(top_seller_ratio) OVER week AS top_seller_ratio_ma_7,
       avg(avg_recency) OVER week AS avg_recency_ma_7
FROM days
WINDOW week AS (ORDER BY feature_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
