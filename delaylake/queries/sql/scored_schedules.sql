-- uses: typed_schedules, vessel_activity, voyage_weather_risk
SELECT *,
       list_sum([0, delay_hours / 48 * 0.5, max_wave_height / 10 * 0.3, port_queue_depth / 20 * 0.2])
           .greatest(0).least(1) AS predicted_risk_score
FROM (
    SELECT *, (SELECT nullif(count(*), 0) FROM port_notices WHERE port_code = destination_port)
                  AS port_queue_depth
    FROM typed_schedules
    LEFT JOIN vessel_activity USING (vessel_mmsi)
    LEFT JOIN voyage_weather_risk USING (voyage_id)
)
