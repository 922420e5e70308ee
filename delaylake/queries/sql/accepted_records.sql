-- uses: staged_json_records, staged_csv_records
SELECT source, file_path FROM staged_json_records WHERE bad_value IS NULL
UNION ALL
SELECT 'schedules', file_path FROM staged_csv_records WHERE reason IS NULL
