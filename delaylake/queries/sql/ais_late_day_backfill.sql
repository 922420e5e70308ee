-- uses: typed_positions
SELECT CAST(position_ts AS DATE) AS position_date,
       count(*) FILTER (first_load < TIMESTAMP '2025-05-31') AS rows_before,
       count(*) AS rows_after, rows_after > rows_before AS rewritten
FROM (SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_load FROM typed_positions GROUP BY ALL)
WHERE position_ts IS NOT NULL
GROUP BY position_date
