-- uses: readings
WITH node_rows AS (
    SELECT *, (floor(latitude * 4) + unnest(range(-2, 4))) / 4 AS node_latitude
    FROM (SELECT DISTINCT latitude, longitude FROM readings)
), nodes AS (
    SELECT latitude, longitude,
           {'latitude': node_latitude, 'longitude': unnest(range(-720, 720)) / 4} AS b
    FROM node_rows
    WHERE abs(node_latitude) <= 90
), measured AS (
    SELECT *,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS km
    FROM nodes a
)
SELECT hour_unix, b.latitude AS latitude, b.longitude AS longitude, count(*) AS cities,
       sum(t2m / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS t2m
FROM readings
JOIN measured USING (latitude, longitude)
WHERE km <= 30
GROUP BY 1, 2, 3
