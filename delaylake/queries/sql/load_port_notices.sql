-- uses: staged_json_records
SELECT file_path, p ->> 'doc_id' AS doc_id, p ->> 'port_code' AS port_code,
       p ->> 'doc_text' AS doc_text, issued_at
FROM staged_json_records
WHERE source = 'port_notices' AND bad_value IS NULL
