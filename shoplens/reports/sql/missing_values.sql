-- uses: column_profile
SELECT table_name, column_name, null_count,
       round_even(round(null_pct * 100, 7), 0) / 100 AS null_pct
FROM column_profile
WHERE null_count > 0
