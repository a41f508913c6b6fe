-- uses: costed_lines
WITH steps (step, step_order, amount) AS (
    SELECT 'gross_revenue', 1, sum(revenue) FROM costed_lines
    UNION ALL SELECT 'cogs', 2, -sum(cost) FROM costed_lines
    UNION ALL SELECT 'discounts', 3, -sum(discount_amount) FROM costed_lines
    UNION ALL SELECT 'shipping', 4, -sum(shipping_fee) FROM shipments
)
SELECT step, step_order, coalesce(amount, 0)::DOUBLE AS amount FROM steps
UNION ALL
SELECT 'net_profit', 5, coalesce(sum(amount), 0)::DOUBLE FROM steps
