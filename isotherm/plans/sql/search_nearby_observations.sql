WITH centre AS (
    SELECT * FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL ORDER BY seq LIMIT 1
), recent AS (
    SELECT *, (SELECT centre FROM centre) AS b
    FROM observations
    WHERE date_unix > (SELECT max(date_unix) FROM observations) - 86400
), measured AS (
    SELECT *,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km
    FROM recent a
)
SELECT record_id,
       row_number() OVER (ORDER BY round(distance_km * 1000), date_unix DESC, record_id) AS hit_no,
       city, date_unix, distance_km, t2m - 273.15 AS t2m_celsius
FROM measured
WHERE distance_km <= 50
