-- uses: scored_schedules, categorised_notices
SELECT voyage_id, vessel_name, delay_hours, avg_wind_speed, max_wave_height, port_queue_depth,
       delay_category, extracted_delay_reason, predicted_risk_score
FROM scored_schedules LEFT JOIN categorised_notices ON destination_port = port_code
