-- uses: verified
SELECT coalesce(clock, 'all') AS utc_hour, coalesce(cover, 'all') AS sky, count(*) AS pairs,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM (
    SELECT error, strftime(moment, '%H') AS clock,
           CASE WHEN tcc < 0.25 THEN 'clear' WHEN tcc > 0.75 THEN 'overcast'
                WHEN tcc IS NULL THEN 'unknown' ELSE 'mixed' END AS cover
    FROM verified
)
GROUP BY CUBE (clock, cover)
