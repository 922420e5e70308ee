-- uses: payload_members
SELECT source, field,
       CASE WHEN kind IS NULL THEN 'invalid'
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS payloads, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CASE source
           WHEN 'ais' THEN field IN ('vessel_mmsi', 'vessel_name', 'latitude', 'longitude',
                                     'position_ts', 'speed_knots', 'nav_status')
           ELSE field IN ('voyage_id', 'observed_at', 'wind_speed_knots', 'wave_height_m', 'condition')
       END AS expected
FROM (
    SELECT source, loaded_at, field, coalesce(json_type(member), 'NULL') AS kind FROM payload_members
    UNION ALL
    SELECT source, loaded_at, '$', json_type(p) FROM json_payloads
    WHERE json_type(p) IS DISTINCT FROM 'OBJECT'
)
GROUP BY ALL
