-- uses: costed_lines
SELECT * FROM costed_lines WHERE order_status = 'delivered' AND order_date <= DATE '2021-12-31'
