-- uses: daily_base_features, calendar_features, lag_features, rolling_features
-- uses: demand_features, external_signal_features, mix_share_features
WITH records (source, feature_date, record) AS (
    SELECT 'Target & Base', feature_date, to_json(t) FROM daily_base_features t
    UNION ALL SELECT 'Calendar', feature_date, to_json(t) FROM calendar_features t
    UNION ALL SELECT 'Lag', feature_date, to_json(t) FROM lag_features t
    UNION ALL SELECT 'Rolling', feature_date, to_json(t) FROM rolling_features t
    UNION ALL SELECT 'Customer', feature_date, to_json(t) FROM demand_features t
    UNION ALL SELECT 'External', feature_date, to_json(t) FROM external_signal_features t
), cells AS (
    SELECT source, feature_date, key AS feature, type = 'NULL' AS is_null
    FROM records, json_each(record)
    WHERE key <> 'feature_date'
    UNION ALL SELECT 'Product Mix', feature_date, feature, value IS NULL FROM mix_share_features
), features AS (
    SELECT feature,
           CASE WHEN feature = 'season' THEN NULL
                WHEN source = 'Calendar' AND regexp_matches(feature, '_(sin|cos)') THEN 'Fourier'
                WHEN feature = 'avg_price_sold_ma7' THEN 'Product Mix'
                WHEN feature IN ('promo_rate_ma_7', 'promo_rate_ma_30') THEN 'External'
                ELSE source END AS family,
           count(*) FILTER (is_null) AS null_count,
           round_even(round(1000 * null_count / count(*), 7), 0) / 10 AS null_pct,
           count(*) FILTER (is_null AND feature_date > (SELECT min(day) + 365 FROM training_days))
               AS kept_null_count
    FROM cells
    GROUP BY source, feature
)
SELECT feature, family, nullif(count(family) OVER (PARTITION BY family), 0) AS family_size,
       null_count, null_pct, kept_null_count
FROM features
