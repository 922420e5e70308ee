-- uses: accepted_records
SELECT file_path, source, CASE WHEN landed_at < TIMESTAMP '2025-06-06' THEN 1 ELSE 2 END AS load_run,
       count(*) AS rows_loaded
FROM accepted_records JOIN stage_files USING (file_path)
GROUP BY ALL
