SELECT payment_method, count(*) AS n_payments, avg(payment_value) AS avg_value,
       avg(installments) AS avg_installments
FROM payments
WHERE payment_method IS NOT NULL
GROUP BY payment_method
