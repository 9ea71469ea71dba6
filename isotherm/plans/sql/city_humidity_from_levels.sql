-- uses: cells, cities
WITH raised AS (
    SELECT city, c.latitude, c.longitude, coalesce(s.altitude, elevation) AS altitude
    FROM cities c
    JOIN stations s USING (seq)
    LEFT JOIN elevations e
      ON floor(100 * c.latitude + 0.5) = floor(100 * e.latitude + 0.5)
     AND floor(100 * c.longitude + 0.5) = floor(100 * e.longitude + 0.5)
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY sample_id) = 1
), offered AS (
    SELECT city, date_unix, altitude, variable, grid_value,
           if(altitude < 44330, 1013.25 * pow(1 - altitude / 44330, 5.255), NULL) AS pressure_hpa,
           try_cast(regexp_extract(variable, '^q_level_([1-9][0-9]*)$', 1) AS INTEGER) AS hpa,
           pressure_hpa IS NOT NULL AND hpa IS NOT NULL AS usable
    FROM raised r
    JOIN cells g
      ON g.latitude = floor(4 * r.latitude + 0.5) / 4
     AND g.longitude = floor(4 * r.longitude + 0.5) / 4
)
SELECT city, date_unix, altitude, pressure_hpa,
       first(hpa ORDER BY abs(hpa - pressure_hpa), hpa DESC) FILTER (usable) AS level_hpa,
       first(grid_value ORDER BY abs(hpa - pressure_hpa), hpa DESC) FILTER (usable)
           AS specific_humidity,
       max(grid_value * 1000) FILTER (variable = 'tp') AS tp_mm
FROM offered
WHERE hpa IS NOT NULL OR variable = 'tp'
GROUP BY city, date_unix, altitude, pressure_hpa
