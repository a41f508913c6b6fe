-- uses: product_margins
SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum
FROM product_margins UNPIVOT INCLUDE NULLS (x FOR measure IN (price, cogs, margin, margin_pct))
GROUP BY measure
