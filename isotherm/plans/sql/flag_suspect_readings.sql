-- uses: readings
WITH compared AS (
    SELECT *,
           t2m - max(t2m) OVER (series RANGE BETWEEN 3600 PRECEDING AND 3600 PRECEDING) AS rise,
           t2m - max(t2m) OVER (series RANGE BETWEEN 3600 FOLLOWING AND 3600 FOLLOWING) AS fall,
           hour_unix - 3600 * row_number() OVER (PARTITION BY city, t2m ORDER BY hour_unix) AS run
    FROM readings
    WINDOW series AS (PARTITION BY city ORDER BY hour_unix)
)
SELECT city, hour_unix, record_id, t2m, t2m < 180 OR t2m > 340 AS out_of_range,
       coalesce(rise > 5 AND fall > 5 OR rise < -5 AND fall < -5, false) AS is_spike,
       count(*) OVER (PARTITION BY city, t2m, run) >= 6 AS is_stuck
FROM compared
QUALIFY out_of_range OR is_spike OR is_stuck
