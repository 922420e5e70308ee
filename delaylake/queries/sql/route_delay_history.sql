-- uses: typed_schedules
SELECT origin_port, destination_port, count(*) AS schedule_rows, count(delay_hours) AS arrived_rows,
       avg(delay_hours) AS route_historical_delay_avg,
       count(*) FILTER (delay_hours > 0) / nullif(count(delay_hours), 0) AS late_share
FROM typed_schedules
WHERE origin_port IS NOT NULL AND destination_port IS NOT NULL
GROUP BY ALL
