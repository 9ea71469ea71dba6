-- uses: cities, readings
WITH measured AS MATERIALIZED (
    SELECT a.city, b.city AS neighbour,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS km
    FROM cities a
    JOIN cities b ON b.latitude BETWEEN a.latitude - 0.25 AND a.latitude + 0.25
    WHERE a.city <> b.city AND km <= 25
), medians AS (
    SELECT m.city, hour_unix, count(*) AS neighbours, median(t2m) AS median_t2m
    FROM measured m
    JOIN readings r ON r.city = m.neighbour
    GROUP BY m.city, hour_unix
)
SELECT medians.*, t2m - median_t2m AS departure
FROM medians
JOIN readings USING (city, hour_unix)
WHERE neighbours >= 3
