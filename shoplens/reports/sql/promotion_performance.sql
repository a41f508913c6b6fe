-- uses: training_lines
SELECT dimension, label,
       (row_number() OVER (PARTITION BY dimension ORDER BY sum(revenue) DESC, label))::INT
       AS revenue_rank,
       sum(quantity)::BIGINT AS units, sum(revenue)::DOUBLE AS revenue,
       coalesce(sum(discount_amount), 0)::DOUBLE AS total_discount,
       avg(discount_amount) AS avg_discount, coalesce(sum(profit), 0)::DOUBLE AS profit,
       100 * total_discount / nullif(sum(revenue + coalesce(discount_amount, 0)), 0)
       AS discount_rate_pct
FROM (SELECT * FROM training_lines JOIN promotions USING (promo_id))
UNPIVOT (label FOR dimension IN (promo_type, promo_name))
GROUP BY dimension, label
QUALIFY dimension = 'promo_type' OR revenue_rank <= 10
