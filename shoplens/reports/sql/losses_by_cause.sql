-- uses: order_contributions
SELECT loss_cause, count(order_id) AS n_orders, coalesce(-sum(contribution), 0)::DOUBLE AS loss,
       100 * loss / nullif(sum(loss) OVER (), 0) AS loss_pct
FROM (VALUES ('pricing'), ('promotion'), ('shipping'), ('returns')) AS causes (loss_cause)
LEFT JOIN order_contributions USING (loss_cause)
GROUP BY loss_cause
