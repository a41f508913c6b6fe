-- uses: shop_days
WITH months AS (
    SELECT date_trunc('month', sales_date)::DATE AS month_start, sum(revenue)::DOUBLE AS revenue,
           sum(cogs)::DOUBLE AS cogs, sum(revenue - cogs)::DOUBLE AS gross_profit,
           100 * sum(revenue - cogs)::DOUBLE / nullif(sum(revenue), 0) AS margin_pct
    FROM shop_days
    GROUP BY month_start
)
SELECT m.*,
       coalesce(m.margin_pct >= avg(m.margin_pct) OVER (), false) AS margin_at_or_above_mean,
       100 * (m.revenue / nullif(lag(m.revenue) OVER (ORDER BY m.month_start), 0) - 1) AS mom_pct,
       100 * (m.revenue / before.revenue - 1) AS yoy_pct
FROM months m
LEFT JOIN months before ON before.month_start + INTERVAL 1 YEAR = m.month_start
         AND before.revenue > 0
