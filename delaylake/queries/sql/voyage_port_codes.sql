WITH candidates AS (
    SELECT voyage_id, destination_port,
           (SELECT list(port_code) FROM port_directory WHERE upper(trim(port_code, ' ')) = wanted) AS by_code,
           (SELECT list(port_code) FROM port_directory WHERE upper(trim(port_name, ' ')) = wanted) AS by_name
    FROM (SELECT *, nullif(upper(trim(destination_port, ' ')), '') AS wanted FROM vessel_schedules)
), resolved AS (
    SELECT voyage_id, destination_port,
           CASE len(coalesce(by_code, by_name)) WHEN 1 THEN coalesce(by_code, by_name)[1] END AS port_code,
           CASE WHEN len(coalesce(by_code, by_name)) > 1 THEN 'ambiguous'
                WHEN by_code IS NOT NULL THEN 'code'
                WHEN by_name IS NOT NULL THEN 'name'
                ELSE 'none' END AS matched_by
    FROM candidates
)
SELECT *, CASE WHEN port_code IS NOT NULL THEN (
    SELECT count(*) FROM port_notices n
    WHERE nullif(upper(trim(n.port_code, ' ')), '') = upper(trim(resolved.port_code, ' '))
) END AS port_queue_depth
FROM resolved
