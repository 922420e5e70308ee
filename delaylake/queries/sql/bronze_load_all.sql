-- uses: accepted_records, load_rejects
SELECT source, rows_before,
       (SELECT count(*) FROM stage_files
        WHERE starts_with(file_path, s.source || '/') AND ends_with(file_path, s.suffix)) AS files_matched,
       coalesce(accepted, 0) AS rows_loaded,
       (SELECT count(*) FROM load_rejects r WHERE r.source = s.source) AS rows_rejected,
       rows_before + rows_loaded AS rows_after
FROM (
    SELECT 'ais' AS source, '.json' AS suffix, count(*) AS rows_before FROM ais_positions
    UNION ALL SELECT 'weather', '.json', count(*) FROM weather_reports
    UNION ALL SELECT 'schedules', '.csv', count(*) FROM vessel_schedules
    UNION ALL SELECT 'port_notices', '.json', count(*) FROM port_notices
    UNION ALL SELECT 'media', '.json', count(*) FROM media_files
) s
LEFT JOIN (SELECT source, count(*) AS accepted FROM accepted_records GROUP BY ALL) USING (source)
