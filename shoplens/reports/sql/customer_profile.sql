-- uses: training_lines
SELECT dimension, label, count(*) AS buyers, sum(spent)::DOUBLE AS revenue
FROM (SELECT coalesce(gender, 'Unknown') AS gender, coalesce(age_group, 'Unknown') AS age_group,
             coalesce(acquisition_channel, 'Unknown') AS acquisition_channel, region,
             (SELECT coalesce(sum(revenue), 0) FROM training_lines l
              WHERE l.customer_id = c.customer_id) AS spent
      FROM customers c LEFT JOIN postal_areas USING (zip)
      WHERE EXISTS (FROM shop_orders o
                    WHERE o.customer_id = c.customer_id AND order_date <= DATE '2021-12-31'))
UNPIVOT (label FOR dimension IN (gender, age_group, acquisition_channel, region))
GROUP BY dimension, label
