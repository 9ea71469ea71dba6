-- uses: history
SELECT floor(latitude)::INTEGER AS cell_south, floor(longitude)::INTEGER AS cell_west,
       moment::DATE AS utc_day, count(DISTINCT (latitude, longitude)) AS points,
       count(*) AS samples,
       sum(t2m * cos(radians(latitude))) / sum(cos(radians(latitude))) AS mean_t2m,
       min(t2m) AS min_t2m, max(t2m) AS max_t2m
FROM history
WHERE t2m IS NOT NULL
GROUP BY ALL
