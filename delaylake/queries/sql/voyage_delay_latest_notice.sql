-- uses: scored_schedules, latest_notices
SELECT voyage_id, vessel_name, delay_hours, avg_wind_speed, max_wave_height, port_queue_depth,
       doc_id, delay_category, extracted_delay_reason, predicted_risk_score
FROM scored_schedules LEFT JOIN latest_notices ON destination_port = port_code
