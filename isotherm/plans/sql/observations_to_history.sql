-- uses: readings
SELECT city, hour_unix, latitude, longitude,
       -wind_speed * sin(radians(wind_deg)) AS u10, -wind_speed * cos(radians(wind_deg)) AS v10,
       t2m, msl, sp, ssrd, tcc, humidity / 10000 AS humidity_scaled
FROM readings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
