-- uses: voyage_delay_analysis
SELECT * EXCLUDE (avg_wind_speed, max_wave_height, port_queue_depth)
FROM voyage_delay_analysis
WHERE delay_hours > 0
