-- uses: order_contributions
SELECT order_date, count(*) AS n_orders, count(*) FILTER (earned < 0) AS losing_orders,
       sum(earned)::DOUBLE AS contribution,
       coalesce(-sum(earned) FILTER (loss_cause = 'pricing'), 0)::DOUBLE AS pricing_loss,
       coalesce(-sum(earned) FILTER (loss_cause = 'promotion'), 0)::DOUBLE AS promotion_loss,
       coalesce(-sum(earned) FILTER (loss_cause = 'shipping'), 0)::DOUBLE AS shipping_loss,
       coalesce(-sum(earned) FILTER (loss_cause = 'returns'), 0)::DOUBLE AS returns_loss
FROM (SELECT order_date, contribution AS earned, loss_cause FROM order_contributions)
WHERE order_date IS NOT NULL
GROUP BY order_date
HAVING sum(earned) < 0
