-- uses: schedules_upsert_current
SELECT origin_port, destination_port, count(*) AS voyages, count(delay_hours) AS arrived_voyages,
       count(*) FILTER (delay_hours > 0) AS late_voyages, avg(delay_hours) AS avg_delay_hours
FROM schedules_upsert_current
WHERE origin_port IS NOT NULL AND destination_port IS NOT NULL
GROUP BY ALL
