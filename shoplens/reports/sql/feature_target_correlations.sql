-- uses: forecast_feature_table
SELECT feature,
       (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature))::INT AS feature_rank,
       correlation,
       CASE WHEN abs(correlation) > 0.7 THEN 'Strong' WHEN abs(correlation) > 0.4 THEN 'Moderate'
            ELSE 'Weak' END AS strength
FROM (SELECT feature, corr(value, revenue) AS correlation
      FROM forecast_feature_table JOIN daily_base_features USING (feature_date)
      WHERE feature <> 'revenue' AND value IS NOT NULL
      GROUP BY feature
      HAVING min(value) < max(value) AND min(revenue) < max(revenue))
QUALIFY feature_rank <= 30
