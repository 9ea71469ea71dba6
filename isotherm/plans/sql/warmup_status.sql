-- uses: records
WITH reported AS (
    SELECT city, hour_unix,
           hour_unix - 3600 * row_number() OVER (PARTITION BY city ORDER BY hour_unix) AS run
    FROM records
    WHERE city IS NOT NULL AND hour_unix IS NOT NULL
    GROUP BY city, hour_unix
), streaks AS (
    SELECT city, max(hour_unix) AS last_hour_unix, count(*) AS hours
    FROM reported
    GROUP BY city, run
    QUALIFY run = max(run) OVER (PARTITION BY city)
)
SELECT city, last_hour_unix, coalesce(hours, 0) AS streak_hours,
       CASE WHEN last_hour_unix IS NULL THEN 'never_seen'
            WHEN last_hour_unix < (SELECT max(hour_unix) FROM reported) - 3600 THEN 'silent'
            WHEN hours < 4 THEN 'warming_up'
            ELSE 'ready' END AS status
FROM (SELECT DISTINCT name AS city FROM stations WHERE name <> '')
LEFT JOIN streaks USING (city)
