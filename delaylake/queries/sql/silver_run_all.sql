SELECT 1 AS step_no, 'AIS flatten' AS step_name, count(*) AS source_rows, count(*) AS target_rows
FROM ais_positions
UNION ALL SELECT 2, 'Schedules', count(*), count(*) FROM vessel_schedules
UNION ALL SELECT 3, 'Weather flatten', count(*), count(*) FROM weather_reports
