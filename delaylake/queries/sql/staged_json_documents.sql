SELECT source, file_path, line, TRY_CAST(line AS JSON) AS document
FROM (
    SELECT split_part(file_path, '/', 1) AS source, file_path,
           unnest(CASE WHEN json_valid(file_text) THEN [file_text]
                       ELSE regexp_split_to_array(file_text, '\r?\n') END) AS line
    FROM stage_files
    WHERE regexp_matches(file_path, '^(ais|weather|port_notices|media)/.*\.json$')
)
WHERE regexp_matches(line, '\S')
