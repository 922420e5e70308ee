-- uses: json_payloads
SELECT p ->> 'vessel_mmsi' AS vessel_mmsi,
       p ->> 'vessel_name' AS vessel_name,
       CASE WHEN regexp_full_match(p ->> 'latitude', {{number}}) AND isfinite(TRY_CAST(p ->> 'latitude' AS DOUBLE))
            THEN TRY_CAST(p ->> 'latitude' AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(p ->> 'longitude', {{number}}) AND isfinite(TRY_CAST(p ->> 'longitude' AS DOUBLE))
            THEN TRY_CAST(p ->> 'longitude' AS DOUBLE) END AS longitude,
       TRY_CAST(regexp_extract(p ->> 'position_ts', {{iso_time}}, 1) AS TIMESTAMP) AS position_ts,
       CASE WHEN regexp_full_match(p ->> 'speed_knots', {{number}}) AND isfinite(TRY_CAST(p ->> 'speed_knots' AS DOUBLE))
            THEN TRY_CAST(p ->> 'speed_knots' AS DOUBLE) END AS speed_knots,
       p ->> 'nav_status' AS nav_status,
       loaded_at
FROM json_payloads
WHERE source = 'ais'
