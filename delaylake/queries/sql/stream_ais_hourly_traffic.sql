-- uses: typed_positions
SELECT date_trunc('hour', position_ts) AS hour_start,
       count(DISTINCT (vessel_mmsi, position_ts)) AS reports, count(DISTINCT vessel_mmsi) AS vessels,
       count(DISTINCT vessel_mmsi) FILTER (lower(trim(nav_status, ' ')) = 'at anchor') AS anchored_vessels
FROM typed_positions
WHERE vessel_mmsi IS NOT NULL AND position_ts BETWEEN loaded_at - INTERVAL 24 HOUR AND loaded_at
GROUP BY ALL
