-- uses: typed_positions
SELECT * EXCLUDE (loaded_at)
FROM typed_positions
WHERE vessel_mmsi IS NOT NULL AND position_ts <= loaded_at
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (
    PARTITION BY vessel_mmsi
    ORDER BY position_ts DESC, latitude DESC, longitude DESC, speed_knots DESC NULLS LAST,
             nav_status DESC NULLS LAST, vessel_name DESC NULLS LAST
) = 1
