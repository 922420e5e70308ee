-- uses: staged_json_records, staged_csv_records
SELECT source, file_path, 'bad_json' AS reason, line AS bad_text
FROM staged_json_documents WHERE document IS NULL
UNION ALL
SELECT source, file_path, 'bad_value', bad_value FROM staged_json_records WHERE bad_value IS NOT NULL
UNION ALL
SELECT 'schedules', file_path, reason, line FROM staged_csv_records WHERE reason IS NOT NULL
