-- uses: training_lines
SELECT order_id, line_no, product_id, order_date, customer_id, category, segment, quantity,
       revenue::DOUBLE AS revenue, cost::DOUBLE AS cogs, profit::DOUBLE AS profit
FROM training_lines
