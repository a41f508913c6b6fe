SELECT age_group FROM customers GROUP BY age_group
