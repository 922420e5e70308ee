-- uses: schedules_upsert_current
SELECT origin_port, destination_port, 1 / count(*) OVER (PARTITION BY origin_port) AS part
FROM schedules_upsert_current
WHERE origin_port <> destination_port
  AND origin_port IN (SELECT port_code FROM port_directory)
  AND destination_port IN (SELECT port_code FROM port_directory)
