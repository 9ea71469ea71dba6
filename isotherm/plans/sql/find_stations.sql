SELECT name, count(seq) OVER (PARTITION BY name) AS entries,
       seq, country, latitude, longitude, altitude
FROM (SELECT DISTINCT name FROM station_commands WHERE name IS NOT NULL)
LEFT JOIN stations USING (name)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq) = 1
