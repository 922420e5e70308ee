SELECT source, loaded_at,
       CASE WHEN len(json_keys(p)) = len(list_distinct(json_keys(p))) THEN p END AS p
FROM (
    SELECT 'ais' AS source, loaded_at, TRY_CAST(raw_payload AS JSON) AS p FROM ais_positions
    UNION ALL
    SELECT 'weather', loaded_at, TRY_CAST(raw_payload AS JSON) FROM weather_reports
)
