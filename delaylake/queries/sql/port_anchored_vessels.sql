-- uses: typed_positions
WITH pairs AS (
    SELECT r.*, port_code,
           2 * 3440.065 * asin(sqrt(
               sin(radians(r.latitude - p.latitude) / 2) ** 2
               + cos(radians(r.latitude)) * cos(radians(p.latitude)) * sin(radians(r.longitude - p.longitude) / 2) ** 2
           )) AS distance
    FROM (SELECT *, row_number() OVER () AS report_no FROM typed_positions) r, port_directory p
    WHERE vessel_mmsi IS NOT NULL AND position_ts IS NOT NULL AND lower(trim(nav_status, ' ')) = 'at anchor'
      AND r.latitude BETWEEN -90 AND 90 AND r.longitude BETWEEN -180 AND 180
      AND p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180
), nearest_port AS (
    SELECT * FROM pairs WHERE distance <= 10
    QUALIFY row_number() OVER (PARTITION BY report_no ORDER BY distance, port_code) = 1
)
SELECT port_code, CAST(position_ts AS DATE) AS position_date,
       count(DISTINCT vessel_mmsi) AS anchored_vessels, count(*) AS reports
FROM nearest_port
GROUP BY ALL
