-- uses: payload_members
SELECT source, field, member ->> '$' AS bad_value, count(*) AS failures, min(loaded_at) AS first_loaded_at
FROM payload_members
WHERE bad_value IS NOT NULL AND CASE
    WHEN source || '.' || field IN ('ais.position_ts', 'weather.observed_at')
        THEN TRY_CAST(regexp_extract(bad_value, {{iso_time}}, 1) AS TIMESTAMP) IS NULL
    WHEN source || '.' || field IN ('ais.latitude', 'ais.longitude', 'ais.speed_knots',
                                    'weather.wind_speed_knots', 'weather.wave_height_m')
        THEN NOT (regexp_full_match(bad_value, {{number}}) AND isfinite(TRY_CAST(bad_value AS DOUBLE)))
    END
GROUP BY ALL
