-- uses: voyage_weather_risk
SELECT * EXCLUDE (weather_risk_score)
FROM voyage_weather_risk
LEFT JOIN (
    SELECT voyage_id, observed_at AS last_observed_at, max(condition) AS last_condition
    FROM typed_weather
    WHERE observed_at IS NOT NULL
    GROUP BY voyage_id, observed_at
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY voyage_id)
) USING (voyage_id)
