-- uses: staged_json_documents
SELECT source, file_path, p,
       TRY_CAST(regexp_extract(p ->> 'issued_at', {{iso_time}}, 1) AS TIMESTAMP) AS issued_at,
       TRY_CAST(regexp_extract(p ->> 'size_bytes', '^([+-]?\d+)(\.0*)?$', 1) AS BIGINT) AS size_bytes,
       CASE WHEN source = 'port_notices' AND issued_at IS NULL THEN p ->> 'issued_at'
            WHEN source = 'media' AND size_bytes IS NULL THEN p ->> 'size_bytes' END AS bad_value
FROM (
    SELECT source, file_path,
           unnest(CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]')
                       ELSE [document] END) AS p
    FROM staged_json_documents
    WHERE document IS NOT NULL
)
