-- uses: shop_days
SELECT sales_date, date_trunc('month', sales_date)::DATE AS month_start,
       revenue::DOUBLE AS revenue, cogs::DOUBLE AS cogs, (revenue - cogs)::DOUBLE AS gross_profit,
       (revenue - cogs)::DOUBLE / nullif(revenue, 0) AS gross_margin,
       (revenue < cogs)::INT AS is_loss_leader_day
FROM shop_days
