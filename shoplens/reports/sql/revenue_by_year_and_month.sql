-- uses: training_days
SELECT *
FROM (SELECT year(day)::INT AS year, lower(strftime(day, '%b')) AS month, revenue::DOUBLE AS revenue
      FROM training_days)
PIVOT (sum(revenue) FOR month IN ('jan', 'feb', 'mar', 'apr', 'may', 'jun',
                                  'jul', 'aug', 'sep', 'oct', 'nov', 'dec'))
