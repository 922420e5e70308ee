-- uses: typed_weather
SELECT voyage_id, count(*) AS observations, avg(wind_speed_knots) AS avg_wind_speed,
       max(wave_height_m) AS max_wave_height,
       least(ifnull(avg_wind_speed, 0) / 50 * 0.5 + ifnull(max_wave_height, 0) / 10 * 0.5, 1)
           AS weather_risk_score
FROM typed_weather
WHERE voyage_id IS NOT NULL
GROUP BY voyage_id
