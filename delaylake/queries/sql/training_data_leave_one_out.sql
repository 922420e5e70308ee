-- uses: schedules_upsert_current, voyage_weather_risk
SELECT voyage_id,
       (SELECT ifnull(avg(o.delay_hours), 0) FROM schedules_upsert_current o
        WHERE o.origin_port = v.origin_port AND o.destination_port = v.destination_port
          AND o.voyage_id <> v.voyage_id) AS route_historical_delay_avg,
       ifnull(weather_risk_score, 0) AS weather_risk_score,
       (SELECT count(*) FROM port_notices WHERE port_code = destination_port) AS port_congestion_index,
       CAST(delay_hours > 0 AS INTEGER) AS is_delayed
FROM schedules_upsert_current v LEFT JOIN voyage_weather_risk USING (voyage_id)
WHERE delay_hours IS NOT NULL
