-- uses: schedules_upsert_current, categorised_notices, voyage_weather_risk
SELECT voyage_id, destination_port, actual_arrival, delay_hours,
       ifnull(delay_category, 'unexplained') AS cause, doc_id, extracted_delay_reason, max_wave_height
FROM schedules_upsert_current
LEFT JOIN voyage_weather_risk USING (voyage_id)
LEFT JOIN (SELECT * FROM categorised_notices WHERE delay_category IS NOT NULL) n
  ON port_code = destination_port AND issued_at BETWEEN actual_arrival - INTERVAL 168 HOUR AND actual_arrival
WHERE delay_hours > 0
QUALIFY row_number() OVER (
    PARTITION BY voyage_id
    ORDER BY issued_at DESC, n.loaded_at DESC, doc_id DESC NULLS LAST, doc_text DESC
) = 1
