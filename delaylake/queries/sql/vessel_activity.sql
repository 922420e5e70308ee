-- uses: typed_positions
SELECT vessel_mmsi, max(vessel_name) AS vessel_name, count(*) AS position_reports,
       avg(speed_knots) AS avg_speed_knots
FROM typed_positions
WHERE vessel_mmsi IS NOT NULL
GROUP BY ALL
