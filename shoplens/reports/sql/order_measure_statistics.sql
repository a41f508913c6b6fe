-- uses: order_economics
SELECT *,
       CASE WHEN skewness > 1 THEN 'Right-skewed' WHEN skewness > 0.5 THEN 'Moderate'
            WHEN skewness IS NOT NULL THEN 'Symmetric' END AS shape,
       abs(log_skewness) < 0.5 AS log_advised
FROM (SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS minimum,
             quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
             max(x) AS maximum,
             CASE WHEN min(x) < max(x) THEN skewness(x) END AS skewness,
             CASE WHEN min(x) < max(x) AND min(x) > -1
                  THEN skewness(CASE WHEN x > -1 THEN ln(1 + x) END) END AS log_skewness
      FROM order_economics
      UNPIVOT INCLUDE NULLS (x FOR measure IN (revenue, units, cogs, profit, margin_pct))
      GROUP BY measure)
