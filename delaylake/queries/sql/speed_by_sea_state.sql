-- uses: typed_positions, typed_weather, schedules_upsert_current
WITH reports AS (
    SELECT * FROM typed_positions
    WHERE vessel_mmsi IS NOT NULL AND position_ts IS NOT NULL
      AND lower(trim(nav_status, ' ')) = 'underway' AND speed_knots >= 0 AND speed_knots < 102.3
), waves AS (
    SELECT vessel_mmsi, observed_at, max(wave_height_m) AS wave
    FROM typed_weather JOIN schedules_upsert_current USING (voyage_id)
    WHERE observed_at IS NOT NULL AND wave_height_m >= 0
    GROUP BY ALL
)
SELECT CASE WHEN observed_at >= position_ts - INTERVAL 24 HOUR
            THEN CAST(least(floor(wave), 10) AS INTEGER) ELSE -1 END AS wave_band_m,
       count(*) AS reports, count(DISTINCT r.vessel_mmsi) AS vessels, avg(speed_knots) AS avg_speed_knots
FROM reports r ASOF LEFT JOIN waves w ON r.vessel_mmsi = w.vessel_mmsi AND position_ts >= observed_at
GROUP BY ALL
