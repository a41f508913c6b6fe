-- uses: training_lines
WITH RECURSIVE sold AS (
    SELECT series, 12 * year(order_date) + month(order_date) AS month, sum(revenue) AS revenue
    FROM (
        SELECT order_date, revenue,
               unnest(['total', 'category:' || category, 'city:' || city]) AS series
        FROM training_lines LEFT JOIN postal_areas USING (zip)
    )
    WHERE series IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT series, month, coalesce(revenue, 0) AS plain,
           plain - lag(plain) OVER (PARTITION BY series ORDER BY month) AS once
    FROM (
        SELECT series, unnest(generate_series(min(month), max(month))) AS month
        FROM sold GROUP BY series HAVING max(month) - min(month) >= 23
    )
    LEFT JOIN sold USING (series, month)
), versions AS (
    SELECT series, differences, count(*) AS n, floor(4 * (n / 100) ^ 0.25)::INT AS lags,
           min(value) < max(value) AS varies, list(value::DOUBLE ORDER BY month) AS y
    FROM (
        SELECT series, month, unnest([0, 1, 2]) AS differences,
               unnest([plain, once, twice]) AS value
        FROM (SELECT *, once - lag(once) OVER (PARTITION BY series ORDER BY month) AS twice
              FROM months)
    )
    WHERE value IS NOT NULL
    GROUP BY series, differences
), residuals AS (
    -- The constant, the earlier changes, the previous value and the change. Each step takes the
    -- first of them out of the others; next to nothing is left of one that depends on those before.
    SELECT series, differences, 1e-18 * list_dot_product(y, y) AS noise, true AS independent,
           [[1.0::DOUBLE FOR t IN range(lags + 2, n + 1)]]
           || [[y[t - k] - y[t - k - 1] FOR t IN range(lags + 2, n + 1)]
               FOR k IN range(1, lags + 1)]
           || [y[lags + 1:n - 1], [y[t] - y[t - 1] FOR t IN range(lags + 2, n + 1)]] AS v
    FROM versions
    UNION ALL
    SELECT series, differences, noise, independent AND square > noise,
           [[c[t] - v[1][t] * list_dot_product(c, v[1]) / greatest(square, 1e-300)
             FOR t IN range(1, len(c) + 1)] FOR c IN v[2:]]
    FROM (SELECT *, list_dot_product(v[1], v[1]) AS square FROM residuals WHERE len(v) > 2)
), tested AS (
    SELECT series, differences, n, lags,
           list_dot_product(v[1], v[1]) AS xx, list_dot_product(v[1], v[2]) AS xy,
           list_sum([(v[2][t] - v[1][t] * xy / xx) ^ 2 FOR t IN range(1, n - lags)]) AS errors,
           CASE WHEN independent AND xx > noise AND errors > noise
                THEN xy / sqrt(xx * errors / (n - 2 * lags - 3)) END AS adf_stat,
           CASE WHEN varies THEN
               list_sum([list_sum(e[1:t]) ^ 2 FOR t IN range(1, n + 1)]) / n / (
                   list_dot_product(e, e) + 2 * list_sum([
                       (1 - k / (lags + 1)) * list_dot_product(e[1:n - k], e[k + 1:n])
                       FOR k IN range(1, lags + 1)]))
           END AS kpss_stat
    FROM (SELECT *, [value - list_avg(y) FOR value IN y] AS e FROM versions)
    JOIN residuals USING (series, differences)
    WHERE len(v) = 2
)
SELECT series, differences, n AS n_values, lags AS n_lags, adf_stat, kpss_stat,
       coalesce(adf_stat < -2.86 AND kpss_stat < 0.463, false) AS is_stationary,
       min(differences) FILTER (is_stationary) OVER (PARTITION BY series) AS advised_differences
FROM tested
