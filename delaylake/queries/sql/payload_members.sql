-- uses: json_payloads
SELECT source, loaded_at,
       unnest(json_keys(p)) AS field,
       unnest(json_extract(p, '$.*')) AS member
FROM json_payloads
WHERE json_type(p) = 'OBJECT'
