-- uses: categorised_notices
SELECT port_code, count(*) AS port_queue_depth,
       count(*) FILTER (delay_category = 'weather') AS weather_notices,
       count(*) FILTER (delay_category = 'congestion') AS congestion_notices,
       count(*) FILTER (delay_category = 'inspection') AS inspection_notices,
       count(*) FILTER (delay_category = 'mechanical') AS mechanical_notices,
       count(*) FILTER (delay_category = 'customs') AS customs_notices,
       count(*) FILTER (delay_category = 'strike') AS strike_notices,
       count(*) FILTER (delay_category IS NULL) AS unclassified_notices
FROM categorised_notices
WHERE port_code IS NOT NULL
GROUP BY ALL
