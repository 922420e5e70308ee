-- uses: schedules_upsert_current, typed_weather
SELECT voyage_id, cutoff_at,
       (SELECT ifnull(avg(o.delay_hours), 0) FROM schedules_upsert_current o
        WHERE o.origin_port = v.origin_port AND o.destination_port = v.destination_port
          AND o.voyage_id <> v.voyage_id AND o.actual_arrival < cutoff_at) AS route_historical_delay_avg,
       (SELECT least(ifnull(avg(wind_speed_knots), 0) / 50 * 0.5 + ifnull(max(wave_height_m), 0) / 10 * 0.5, 1)
        FROM typed_weather w
        WHERE w.voyage_id = v.voyage_id AND observed_at < cutoff_at) AS weather_risk_score,
       (SELECT count(*) FROM port_notices
        WHERE port_code = destination_port
          AND issued_at < cutoff_at AND issued_at >= cutoff_at - INTERVAL 168 HOUR) AS port_congestion_index,
       delay_hours, CAST(delay_hours > 0 AS INTEGER) AS is_delayed
FROM (SELECT *, estimated_arrival - INTERVAL 48 HOUR AS cutoff_at FROM schedules_upsert_current) v
WHERE cutoff_at IS NOT NULL
