WITH measured AS (
    SELECT seq, b.latitude AS grid_latitude, b.longitude AS grid_longitude,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km
    FROM stations a
    JOIN (SELECT DISTINCT latitude, longitude FROM grid_history) b
      ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
), tied AS (
    SELECT * FROM measured
    WHERE distance_km <= 50
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY seq) + 1e-6
)
SELECT seq, grid_latitude, grid_longitude, distance_km
FROM stations
LEFT JOIN tied USING (seq)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY grid_latitude, grid_longitude) = 1
