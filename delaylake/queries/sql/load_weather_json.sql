-- uses: staged_json_records
SELECT file_path, coalesce(CAST(p AS VARCHAR), 'null') AS raw_payload,
       p ->> 'voyage_id' AS voyage_id, p ->> 'observed_at' AS observed_at
FROM staged_json_records
WHERE source = 'weather'
