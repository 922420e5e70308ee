-- uses: schedules_upsert_current, typed_positions, typed_weather, categorised_notices
WITH v AS (
    SELECT *, estimated_arrival - INTERVAL 168 HOUR AS since
    FROM schedules_upsert_current WHERE delay_hours IS NOT NULL
    ORDER BY delay_hours DESC, voyage_id LIMIT 1
)
SELECT voyage_id, 'schedule' AS record_kind, s.loaded_at AS event_at, s.destination_port AS detail,
       CAST(s.delay_hours AS DOUBLE) AS reading
FROM v JOIN typed_schedules s USING (voyage_id)
UNION ALL
SELECT voyage_id, 'weather', observed_at, condition, wave_height_m
FROM v JOIN typed_weather USING (voyage_id)
UNION ALL
SELECT voyage_id, 'position', position_ts, nav_status, speed_knots
FROM v JOIN typed_positions USING (vessel_mmsi) WHERE position_ts BETWEEN since AND actual_arrival
UNION ALL
SELECT voyage_id, 'notice', issued_at, delay_category, NULL
FROM v JOIN categorised_notices ON port_code = destination_port
WHERE issued_at BETWEEN since AND actual_arrival
