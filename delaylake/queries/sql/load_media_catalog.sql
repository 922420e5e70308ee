-- uses: staged_json_records
SELECT file_path, p ->> 'file_name' AS file_name, p ->> 'file_url' AS file_url,
       p ->> 'file_type' AS file_type, size_bytes
FROM staged_json_records
WHERE source = 'media' AND bad_value IS NULL
