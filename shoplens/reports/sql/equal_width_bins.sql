-- All histograms with a fixed number of bins, by subject and measure.
-- uses: order_economics, order_amounts, product_margins, training_days
WITH observed (subject, measure, bins, x) AS (
    SELECT 'order', 'revenue', 50, revenue FROM order_economics
    UNION ALL SELECT 'order', 'log_revenue', 50, ln(1 + revenue)
              FROM order_economics WHERE revenue > -1
    UNION ALL SELECT 'order', 'paid_amount', 50, amount::DOUBLE FROM order_amounts
    UNION ALL SELECT 'order margin', 'margin_pct', 50, margin_pct FROM order_economics
    UNION ALL SELECT 'day', 'revenue', 50, revenue::DOUBLE FROM training_days WHERE revenue > 0
    UNION ALL SELECT 'product', measure, 30, x
              FROM product_margins UNPIVOT (x FOR measure IN (price, cogs, margin_pct))
), ranges AS (
    SELECT subject, measure, min(x) AS low, (max(x) - min(x)) / bins AS width,
           CASE WHEN max(x) > min(x) THEN bins ELSE 1 END AS used
    FROM observed
    WHERE x IS NOT NULL
    GROUP BY subject, measure, bins
), placed AS (
    SELECT subject, measure, x,
           least(floor(round((x - low) / nullif(width, 0), 11)), used - 1) AS bin
    FROM observed JOIN ranges USING (subject, measure)
)
SELECT subject, measure, bin::INT AS bin, low + bin * width AS bin_low,
       low + (bin + 1) * width AS bin_high, count(x) AS n
FROM (SELECT *, unnest(range(used)) AS bin FROM ranges)
LEFT JOIN placed USING (subject, measure, bin)
GROUP BY ALL
