-- uses: typed_positions, typed_weather
WITH pairs AS (
    SELECT 'schedules' AS own, 'positions' AS other, vessel_mmsi AS k FROM vessel_schedules
    UNION ALL SELECT 'positions', 'schedules', vessel_mmsi FROM typed_positions
    UNION ALL SELECT 'schedules', 'weather', voyage_id FROM vessel_schedules
    UNION ALL SELECT 'weather', 'schedules', voyage_id FROM typed_weather
    UNION ALL SELECT 'schedules', 'notices', destination_port FROM vessel_schedules
    UNION ALL SELECT 'notices', 'schedules', port_code FROM port_notices
), links AS (
    SELECT unnest(['schedules_to_' || side, side || '_to_schedules']) AS link
    FROM (VALUES ('positions'), ('weather'), ('notices')) AS sides(side)
)
SELECT link, count(a.own) AS total_rows,
       count(a.own) - count(a.k) AS null_key_rows, count(b.k) AS matched_rows,
       count(a.k) - count(b.k) AS orphan_rows,
       count(DISTINCT a.k) FILTER (b.k IS NULL) AS orphan_keys
FROM links
LEFT JOIN pairs a ON link = a.own || '_to_' || a.other
LEFT JOIN (SELECT DISTINCT * FROM pairs) b ON a.own = b.other AND a.other = b.own AND a.k = b.k
GROUP BY ALL
