-- uses: json_payloads
SELECT p ->> 'voyage_id' AS voyage_id,
       TRY_CAST(regexp_extract(p ->> 'observed_at', {{iso_time}}, 1) AS TIMESTAMP) AS observed_at,
       CASE WHEN regexp_full_match(p ->> 'wind_speed_knots', {{number}}) AND isfinite(TRY_CAST(p ->> 'wind_speed_knots' AS DOUBLE))
            THEN TRY_CAST(p ->> 'wind_speed_knots' AS DOUBLE) END AS wind_speed_knots,
       CASE WHEN regexp_full_match(p ->> 'wave_height_m', {{number}}) AND isfinite(TRY_CAST(p ->> 'wave_height_m' AS DOUBLE))
            THEN TRY_CAST(p ->> 'wave_height_m' AS DOUBLE) END AS wave_height_m,
       p ->> 'condition' AS condition,
       loaded_at
FROM json_payloads
WHERE source = 'weather'
