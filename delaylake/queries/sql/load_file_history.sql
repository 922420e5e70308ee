-- uses: accepted_records, load_rejects
SELECT split_part(file_path, '/', 1) AS source, file_path,
       count(*) FILTER (accepted) AS rows_loaded,
       count(*) FILTER (NOT accepted) AS rows_rejected
FROM (
    SELECT file_path, true AS accepted FROM accepted_records
    UNION ALL
    SELECT file_path, false FROM load_rejects
)
GROUP BY file_path
