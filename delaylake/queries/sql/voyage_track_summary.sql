-- uses: typed_positions, schedules_upsert_current
WITH assigned AS (
    SELECT voyage_id, vessel_mmsi, delay_hours, position_ts, latitude, longitude
    FROM typed_positions JOIN schedules_upsert_current USING (vessel_mmsi)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND coalesce(actual_arrival, estimated_arrival) >= position_ts
    QUALIFY row_number() OVER (PARTITION BY vessel_mmsi, position_ts, latitude, longitude
                               ORDER BY coalesce(actual_arrival, estimated_arrival), voyage_id) = 1
), steps AS (
    SELECT *, lag(latitude) OVER w AS from_lat, lag(longitude) OVER w AS from_lon
    FROM assigned
    WINDOW w AS (PARTITION BY voyage_id ORDER BY position_ts, latitude, longitude)
)
SELECT voyage_id, vessel_mmsi, delay_hours, count(*) AS fixes,
       min(position_ts) AS first_fix_at, max(position_ts) AS last_fix_at,
       ifnull(sum(2 * 3440.065 * asin(sqrt(
           sin(radians(latitude - from_lat) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(from_lat)) * sin(radians(longitude - from_lon) / 2) ** 2
       ))), 0) AS distance_nm
FROM steps
GROUP BY ALL
