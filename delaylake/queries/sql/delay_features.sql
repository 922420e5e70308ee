-- uses: scored_schedules, route_delay_history
SELECT voyage_id, CAST(CAST(estimated_arrival AS DATE) - DATE '2025-06-01' AS BIGINT) AS days_to_arrival,
       ifnull(route_historical_delay_avg, 0) AS route_historical_delay_avg,
       ifnull(weather_risk_score, 0) AS weather_risk_score,
       ifnull(port_queue_depth, 0) AS port_congestion_index,
       CASE WHEN delay_hours > 0 THEN 1 ELSE 0 END AS is_delayed
FROM scored_schedules LEFT JOIN route_delay_history USING (origin_port, destination_port)
