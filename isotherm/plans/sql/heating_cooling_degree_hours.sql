-- uses: history
WITH numbered AS (
    SELECT *, strftime(moment, '%Y-%m') AS utc_month, t2m < 273.15 AS frost,
           date_unix - 3600 * row_number() OVER (
               PARTITION BY latitude, longitude, t2m < 273.15 ORDER BY date_unix) AS run
    FROM history
    WHERE t2m IS NOT NULL
), measured AS (
    SELECT *, count(*) OVER (PARTITION BY latitude, longitude, utc_month, frost, run) AS run_hours
    FROM numbered
)
SELECT latitude, longitude, utc_month, count(*) AS hours,
       sum(greatest(291.15 - t2m, 0)) AS heating_degree_hours,
       sum(greatest(t2m - 291.15, 0)) AS cooling_degree_hours,
       count(*) FILTER (frost) AS frost_hours,
       coalesce(max(run_hours) FILTER (frost), 0) AS longest_frost_hours
FROM measured
GROUP BY latitude, longitude, utc_month
