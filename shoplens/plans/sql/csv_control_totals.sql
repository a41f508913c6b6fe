-- uses: table_cells
SELECT table_name, column_name, count(*) FILTER (present) AS row_count,
       row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       (sum(length(cell)) FILTER (data_type = 'varchar'))::BIGINT AS text_length,
       sum(try_cast(cell AS DOUBLE)) FILTER (
           data_type NOT IN ('varchar', 'date', 'timestamp')
           AND column_name <> 'zip' AND NOT ends_with(column_name, '_id')) AS number_sum,
       min(try_cast(cell AS DATE)) FILTER (data_type = 'date') AS min_date,
       max(try_cast(cell AS DATE)) FILTER (data_type = 'date') AS max_date
FROM (SELECT * REPLACE (nullif(cell, '') AS cell) FROM table_cells)
GROUP BY table_name, column_name
