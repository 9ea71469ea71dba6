-- uses: readings
SELECT ['country_day', 'country', NULL, 'total'][grouping(country, utc_day) + 1] AS grain,
       country, utc_day, count(DISTINCT city) AS cities, count(*) AS readings,
       avg(t2m) AS mean_t2m, min(t2m) AS min_t2m, max(t2m) AS max_t2m
FROM (
    SELECT city, t2m, moment::DATE AS utc_day, coalesce(s.country, 'unknown') AS country
    FROM readings
    LEFT JOIN (SELECT name, first(country ORDER BY seq) AS country FROM stations GROUP BY name) s
      ON s.name = city
)
GROUP BY ROLLUP (country, utc_day)
