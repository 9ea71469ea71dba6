-- uses: records
SELECT city, hour_unix + 3600 AS first_missing_unix,
       (coalesce(lead(hour_unix) OVER series - 3600, max(hour_unix) OVER ()) - hour_unix) // 3600
           AS hours_missing,
       lead(hour_unix) OVER series IS NULL AS is_open
FROM (SELECT DISTINCT city, hour_unix FROM records WHERE city IS NOT NULL AND hour_unix IS NOT NULL)
WINDOW series AS (PARTITION BY city ORDER BY hour_unix)
QUALIFY hours_missing > 0
