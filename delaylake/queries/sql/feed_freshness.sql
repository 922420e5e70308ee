-- uses: typed_positions, typed_weather
SELECT source, CAST(loaded_at AS DATE) AS load_date, count(*) AS records,
       count(lag_seconds) AS timed_records,
       count(*) FILTER (lag_seconds > 900) AS late_records,
       count(*) FILTER (lag_seconds < 0) AS future_records,
       median(lag_seconds) AS median_lag_seconds
FROM (
    SELECT *, (epoch_us(loaded_at) - epoch_us(event_at)) / 1e6 AS lag_seconds
    FROM (
        SELECT 'ais' AS source, loaded_at, position_ts AS event_at FROM typed_positions
        UNION ALL SELECT 'weather', loaded_at, observed_at FROM typed_weather
        UNION ALL SELECT 'port_notices', loaded_at, issued_at FROM port_notices
    )
)
GROUP BY ALL
