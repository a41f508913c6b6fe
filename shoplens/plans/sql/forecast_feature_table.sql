-- uses: daily_base_features, calendar_features, lag_features, rolling_features
-- uses: demand_features, external_signal_features, mix_share_features
WITH wide AS (
    SELECT feature_date, COLUMNS(* EXCLUDE (feature_date, season))::DOUBLE
    FROM daily_base_features
    JOIN calendar_features USING (feature_date)
    JOIN lag_features USING (feature_date)
    JOIN rolling_features USING (feature_date)
    JOIN demand_features USING (feature_date)
    JOIN external_signal_features USING (feature_date)
)
SELECT *
FROM (FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (feature_date))))
      UNION ALL BY NAME
      FROM mix_share_features
      UNION ALL BY NAME
      SELECT feature_date, 'season' AS feature, season AS text_value FROM calendar_features)
WHERE feature_date > (SELECT min(day) + 365 FROM training_days)
