-- uses: table_overview, merge_cart_lines, validate_dataset
WITH cleaned (output_name, row_count, revenue) AS (
    SELECT table_name, row_count, NULL FROM table_overview
    WHERE table_name NOT IN ('order_items', 'TOTAL')
    UNION ALL SELECT 'order_items', count(*), sum(quantity * unit_price) FROM merge_cart_lines
    UNION ALL SELECT 'daily_sales', count(*), sum(revenue)::DOUBLE FROM shop_days
), bases (mart, output_name) AS (
    VALUES ('transaction_master', 'order_items'), ('returns_enriched', 'order_returns'),
           ('reviews_enriched', 'reviews'), ('daily_summary', 'daily_sales')
)
SELECT 'clean' AS stage, * FROM cleaned
UNION ALL
SELECT 'validate', 'failed_checks', count(*), NULL
FROM validate_dataset
WHERE layer = 'cleaned' AND NOT passed
UNION ALL
SELECT 'marts', mart, row_count, revenue FROM bases JOIN cleaned USING (output_name)
