-- uses: typed_positions
SELECT vessel_mmsi, lag(position_ts) OVER (PARTITION BY vessel_mmsi ORDER BY position_ts) AS silent_from,
       position_ts AS silent_until, (epoch_us(position_ts) - epoch_us(silent_from)) / 3600e6 AS gap_hours
FROM typed_positions
WHERE vessel_mmsi IS NOT NULL AND position_ts IS NOT NULL
QUALIFY gap_hours > 72
