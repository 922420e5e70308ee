SELECT file_path, line,
       [nullif(nullif(CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END,
                      ''), 'NULL')
        FOR cell IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*|),', 1)] AS cells,
       TRY_CAST(regexp_extract(cells[5], {{iso_time}}, 1) AS TIMESTAMP) AS estimated_arrival,
       TRY_CAST(regexp_extract(cells[6], {{iso_time}}, 1) AS TIMESTAMP) AS actual_arrival,
       CASE WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){6}') THEN 'bad_shape'
            WHEN cells[5] IS NOT NULL AND estimated_arrival IS NULL
              OR cells[6] IS NOT NULL AND actual_arrival IS NULL THEN 'bad_value' END AS reason
FROM (
    SELECT file_path, unnest(regexp_split_to_array(file_text, '\r?\n')[2:]) AS line
    FROM stage_files
    WHERE regexp_matches(file_path, '^schedules/.*\.csv$')
)
WHERE regexp_matches(line, '\S')
