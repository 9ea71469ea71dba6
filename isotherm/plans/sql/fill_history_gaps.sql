-- uses: history
WITH known AS (
    SELECT * FROM history WHERE t2m IS NOT NULL
), every_hour AS (
    SELECT latitude, longitude,
           unnest(generate_series(min(date_unix), max(date_unix), 3600)) AS date_unix
    FROM known
    GROUP BY latitude, longitude
)
SELECT h.date_unix, h.latitude, h.longitude,
       CASE WHEN a.date_unix = b.date_unix THEN a.t2m
            WHEN b.date_unix - a.date_unix <= 4 * 3600
            THEN a.t2m + (b.t2m - a.t2m) * (h.date_unix - a.date_unix) / (b.date_unix - a.date_unix)
       END AS t2m,
       CASE WHEN a.date_unix = b.date_unix THEN 'stored'
            WHEN b.date_unix - a.date_unix <= 4 * 3600 THEN 'interpolated'
            ELSE 'missing' END AS origin
FROM every_hour h
ASOF JOIN known a
  ON a.latitude = h.latitude AND a.longitude = h.longitude AND h.date_unix >= a.date_unix
ASOF JOIN known b
  ON b.latitude = h.latitude AND b.longitude = h.longitude AND h.date_unix <= b.date_unix
