-- uses: typed_positions
WITH instants AS (
    SELECT vessel_mmsi, position_ts, bool_or(lower(trim(nav_status, ' ')) = 'at anchor') AS anchored
    FROM typed_positions
    WHERE vessel_mmsi IS NOT NULL AND position_ts IS NOT NULL AND nav_status IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *, lag(anchored) OVER w AND position_ts <= lag(position_ts) OVER w + INTERVAL 12 HOUR AS goes_on
    FROM instants
    WINDOW w AS (PARTITION BY vessel_mmsi ORDER BY position_ts)
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY vessel_mmsi ORDER BY position_ts)
                  AS spell
    FROM linked WHERE anchored
)
SELECT vessel_mmsi, min(position_ts) AS started_at, max(position_ts) AS ended_at, count(*) AS instants,
       (epoch_us(ended_at) - epoch_us(started_at)) / 3600e6 AS wait_hours
FROM numbered
GROUP BY vessel_mmsi, spell
