-- uses: column_profile
SELECT coalesce(table_name, 'TOTAL') AS table_name, sum(n)::BIGINT AS row_count,
       sum(width)::BIGINT AS column_count, sum(gaps)::BIGINT AS null_cells,
       sum(gappy)::BIGINT AS columns_with_nulls, sum(n - different)::BIGINT AS duplicate_rows
FROM (SELECT table_name, max(non_null_count + null_count) AS n, count(*) AS width,
             sum(null_count) AS gaps, count(*) FILTER (null_count > 0) AS gappy,
             (SELECT count(DISTINCT record) FROM table_rows r
              WHERE r.table_name = p.table_name) AS different
      FROM column_profile p
      GROUP BY table_name)
GROUP BY ROLLUP (table_name)
