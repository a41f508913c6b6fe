-- uses: training_days
SELECT day AS feature_date, year(day)::INT AS year, month(day)::INT AS month,
       quarter(day)::INT AS quarter, (isodow(day) - 1)::INT AS day_of_week,
       day(day)::INT AS day_of_month, dayofyear(day)::INT AS day_of_year,
       week(day)::INT AS week_of_year, (isodow(day) > 5)::INT AS is_weekend,
       (month(day - 1) <> month(day))::INT AS is_month_start,
       (month(day + 1) <> month(day))::INT AS is_month_end,
       (quarter(day - 1) <> quarter(day))::INT AS is_quarter_start,
       (quarter(day + 1) <> quarter(day))::INT AS is_quarter_end,
       ceil(day(day) / 7)::INT AS week_of_month,
       CASE WHEN month(day) IN (12, 1, 2) THEN 'cold' WHEN month(day) <= 8 THEN 'hot_rainy'
            ELSE 'cool' END AS season,
       (strftime(day, '%m-%d') BETWEEN '01-15' AND '02-15')::INT AS is_tet_season,
       (strftime(day, '%m-%d') BETWEEN '11-09' AND '11-13')::INT AS is_1111,
       (strftime(day, '%m-%d') BETWEEN '12-10' AND '12-14')::INT AS is_1212,
       sin(2 * pi() * 1 * day_of_year / 365.25) AS yearly_sin_1,
       cos(2 * pi() * 1 * day_of_year / 365.25) AS yearly_cos_1,
       sin(2 * pi() * 2 * day_of_year / 365.25) AS yearly_sin_2,
       cos(2 * pi() * 2 * day_of_year / 365.25) AS yearly_cos_2,
       sin(2 * pi() * 3 * day_of_year / 365.25) AS yearly_sin_3,
       cos(2 * pi() * 3 * day_of_year / 365.25) AS yearly_cos_3,
       sin(2 * pi() * 1 * day_of_week / 7) AS weekly_sin_1,
       cos(2 * pi() * 1 * day_of_week / 7) AS weekly_cos_1,
       sin(2 * pi() * 2 * day_of_week / 7) AS weekly_sin_2,
       cos(2 * pi() * 2 * day_of_week / 7) AS weekly_cos_2,
       sin(2 * pi() * 1 * day_of_month / 30.44) AS monthly_sin_1,
       cos(2 * pi() * 1 * day_of_month / 30.44) AS monthly_cos_1,
       sin(2 * pi() * 2 * day_of_month / 30.44) AS monthly_sin_2,
       cos(2 * pi() * 2 * day_of_month / 30.44) AS monthly_cos_2
FROM training_days
