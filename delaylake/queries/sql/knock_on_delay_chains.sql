-- uses: schedules_upsert_current
SELECT first(voyage_id ORDER BY estimated_arrival, voyage_id) AS first_voyage_id,
       last(voyage_id ORDER BY estimated_arrival, voyage_id) AS last_voyage_id,
       vessel_mmsi, count(*) AS voyages, CAST(sum(delay_hours) AS BIGINT) AS total_delay_hours,
       max(delay_hours) AS max_delay_hours
FROM (
    SELECT *, count(*) FILTER (ifnull(delay_hours, 0) <= 0)
                  OVER (PARTITION BY vessel_mmsi ORDER BY estimated_arrival, voyage_id) AS breaks
    FROM schedules_upsert_current
    WHERE vessel_mmsi IS NOT NULL AND estimated_arrival IS NOT NULL
)
WHERE delay_hours > 0
GROUP BY vessel_mmsi, breaks
HAVING count(*) >= 2
