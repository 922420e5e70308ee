WITH texts AS (
    SELECT doc_text AS body FROM port_notices UNION SELECT query_text FROM saved_searches
), slots AS (
    SELECT body, CAST('0x' || md5(word)[1:8] AS BIGINT) % 768 AS slot,
           sum(CASE WHEN md5(word)[9] < '8' THEN 1 ELSE -1 END) AS total
    FROM (SELECT body, unnest(regexp_extract_all(lower(body), {{word}})) AS word
          FROM texts)
    GROUP BY ALL
), sparse AS (
    SELECT body, map_from_entries(list((slot, total))) AS totals, sqrt(sum(total * total)) AS norm
    FROM slots GROUP BY body
)
SELECT body, [CAST(coalesce(totals[slot] / nullif(norm, 0), 0) AS FLOAT) FOR slot IN range(768)] AS floats,
       CASE WHEN norm > 0 THEN CAST(floats AS DOUBLE[]) END AS direction
FROM texts LEFT JOIN sparse USING (body)
