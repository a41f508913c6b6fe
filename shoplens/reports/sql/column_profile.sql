-- uses: table_cells
SELECT table_name, column_name,
       CASE data_type WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int'
                      WHEN 'timestamp' THEN 'timestamp_ntz' ELSE data_type END AS data_type,
       count(cell) AS non_null_count,
       count(*) FILTER (present AND cell IS NULL) AS null_count,
       100 * null_count / nullif(count(*) FILTER (present), 0) AS null_pct,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN data_type <> 'varchar' THEN NULL WHEN distinct_count > 50 THEN 'HIGH'
            WHEN distinct_count > 10 THEN 'MEDIUM' ELSE 'LOW' END AS cardinality,
       first(CASE WHEN data_type LIKE 'decimal%' THEN cell::DECIMAL(18, 4)::VARCHAR
                  WHEN data_type = 'double' THEN regexp_replace(upper(cell), '^(-?\d)E', '\1.0E')
                  ELSE cell END
             ORDER BY CASE WHEN data_type <> 'varchar' THEN try_cast(cell AS DOUBLE) END, cell)
       AS sample_value
FROM table_cells
GROUP BY table_name, column_name, data_type
