-- uses: staged_json_records
SELECT file_path, coalesce(CAST(p AS VARCHAR), 'null') AS raw_payload,
       p ->> 'vessel_mmsi' AS vessel_mmsi, p ->> 'position_ts' AS position_ts
FROM staged_json_records
WHERE source = 'ais'
