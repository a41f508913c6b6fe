-- uses: order_contributions
SELECT order_id, order_date, COLUMNS(* EXCLUDE (order_id, order_date, loss_cause))::DOUBLE,
       loss_cause
FROM order_contributions
