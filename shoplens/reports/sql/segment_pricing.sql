-- uses: product_margins
SELECT segment, count(*) AS n_products, avg(price) AS avg_price, avg(cogs) AS avg_cogs,
       avg(margin) AS avg_margin, avg(margin_pct) AS avg_margin_pct
FROM product_margins
WHERE segment IS NOT NULL
GROUP BY segment
