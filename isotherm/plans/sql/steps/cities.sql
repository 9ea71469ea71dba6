-- Each named city at its first located registry entry.
SELECT name AS city, seq, latitude, longitude
FROM stations
WHERE name <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq) = 1
