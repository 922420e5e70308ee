SELECT coalesce(nullif(lower(trim(file_type, ' ')), ''), 'unknown') AS file_type,
       count(*) AS entries, count(DISTINCT file_url) AS distinct_urls,
       count(*) FILTER (size_bytes IS NULL OR size_bytes < 0) AS unsized_entries,
       CAST(coalesce(sum(size_bytes) FILTER (size_bytes >= 0), 0) AS BIGINT) AS total_bytes,
       max(size_bytes) FILTER (size_bytes >= 0) AS largest_bytes
FROM media_files
GROUP BY 1
