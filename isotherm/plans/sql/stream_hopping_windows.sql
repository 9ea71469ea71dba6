-- uses: windowed
SELECT city_key AS city, window_start_unix, count(*) AS records,
       count(DISTINCT floor(event_unix / 3600))::INTEGER AS hours,
       min(t2m) AS min_t2m, max(t2m) AS max_t2m, avg(t2m) AS mean_t2m
FROM windowed
GROUP BY city_key, window_start_unix
