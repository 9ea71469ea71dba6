-- uses: readings
SELECT city, moment::DATE AS utc_day, count(*)::INTEGER AS hours,
       min(t2m - 273.15) AS min_celsius, max(t2m - 273.15) AS max_celsius,
       avg(t2m - 273.15) AS mean_celsius,
       first(hour(moment) ORDER BY t2m DESC, hour_unix)::INTEGER AS warmest_hour,
       sum(tp) AS precipitation_mm, max(wind_speed) AS max_wind_speed,
       avg(humidity) AS mean_humidity
FROM readings
GROUP BY city, utc_day
