SELECT * EXCLUDE (points),
       round_even(round(points * 10, 7), 0) / 10 AS inventory_health_index,
       coalesce(stockout_flag = 1 AND overstock_flag = 1, false)::INT AS dual_flag_anomaly
FROM (SELECT *,
             25 * (1 - stockout_flag::DOUBLE) + 25 * (1 - overstock_flag::DOUBLE)
             + 25 * CASE WHEN fill_rate < 0 THEN 0 WHEN fill_rate > 1 THEN 1 ELSE fill_rate END
             + CASE WHEN days_of_supply < 7 THEN 0
                    WHEN days_of_supply < 30 THEN 25 * (days_of_supply - 7) / 23
                    WHEN days_of_supply <= 90 THEN 25
                    WHEN days_of_supply <= 365 THEN 25 - 20 * (days_of_supply - 90) / 275
                    ELSE 5 END AS points
      FROM inventory)
