-- uses: feature_catalogue
SELECT coalesce(family, 'TOTAL') AS family, count(*) AS n_features
FROM feature_catalogue
WHERE family IS NOT NULL
GROUP BY ROLLUP (family)
