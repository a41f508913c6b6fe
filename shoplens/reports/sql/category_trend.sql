-- uses: training_lines
WITH leaders AS (
    SELECT category,
           (row_number() OVER (ORDER BY sum(revenue) DESC, category))::INT AS category_rank
    FROM training_lines
    WHERE category IS NOT NULL
    GROUP BY category
    QUALIFY category_rank <= 5
)
SELECT *, (revenue + lag(revenue) OVER w + lag(revenue, 2) OVER w) / 3 AS ma_3
FROM (SELECT category, date_trunc('month', order_date)::DATE AS month_start, category_rank,
             sum(revenue)::DOUBLE AS revenue
      FROM training_lines JOIN leaders USING (category)
      GROUP BY ALL)
WINDOW w AS (PARTITION BY category ORDER BY month_start)
