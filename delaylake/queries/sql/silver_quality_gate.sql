-- uses: silver_ais_flatten, silver_schedule_delays, silver_weather_flatten
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
       column_name = CASE table_name WHEN 'positions' THEN 'vessel_mmsi' ELSE 'voyage_id' END AS required,
       NOT (required AND filled < row_count) AS passed
FROM (
    SELECT 'positions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM silver_ais_flatten
    UNION ALL BY NAME
    SELECT 'schedules' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM silver_schedule_delays
    UNION ALL BY NAME
    SELECT 'weather' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM silver_weather_flatten
) UNPIVOT (filled FOR column_name IN (* EXCLUDE (table_name, row_count)))
