-- uses: schedules_upsert_current, voyage_weather_risk
SELECT driver, count(x) AS voyages,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT delay_hours) FILTER (x IS NOT NULL) > 1
            THEN corr(delay_hours, x) END AS correlation,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(delay_hours, x) END AS hours_per_unit
FROM (
    SELECT delay_hours, avg_wind_speed, max_wave_height,
           (SELECT CAST(count(*) AS DOUBLE) FROM port_notices WHERE port_code = destination_port)
               AS port_queue_depth
    FROM schedules_upsert_current LEFT JOIN voyage_weather_risk USING (voyage_id)
    WHERE delay_hours IS NOT NULL
) UNPIVOT INCLUDE NULLS (x FOR driver IN (avg_wind_speed, max_wave_height, port_queue_depth))
RIGHT JOIN (VALUES ('avg_wind_speed'), ('max_wave_height'), ('port_queue_depth')) AS factors(driver)
    USING (driver)
GROUP BY driver
