-- uses: history
SELECT date_unix, latitude, longitude, wind_speed,
       if(wind_speed = 0, 180, (degrees(atan2(v10, u10)) + 180) % 360) AS wind_deg,
       if(wind_speed = 0, 180, (degrees(atan2(u10, v10)) + 180) % 360) AS compass_deg
FROM history
