-- uses: typed_positions
SELECT CAST(floor(latitude / 10) * 10 AS INTEGER) AS cell_lat,
       CAST(floor(longitude / 10) * 10 AS INTEGER) AS cell_lon,
       strftime(position_ts, '%Y-%m') AS position_month,
       count(*) AS reports, count(DISTINCT vessel_mmsi) AS vessels
FROM typed_positions
WHERE vessel_mmsi IS NOT NULL AND position_ts IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
