-- uses: records
WITH wet AS (
    SELECT city, hour_unix, max(tp) AS amount,
           hour_unix - lag(hour_unix) OVER (PARTITION BY city ORDER BY hour_unix) AS step
    FROM records
    WHERE city IS NOT NULL AND date_unix IS NOT NULL AND tp > 0
    GROUP BY city, hour_unix
)
SELECT city, min(hour_unix) AS first_hour_unix, max(hour_unix) AS last_hour_unix,
       count(*) AS wet_hours, sum(amount) AS total_mm, max(amount) AS peak_mm
FROM (
    SELECT *, count(*) FILTER (step > 7200) OVER (PARTITION BY city ORDER BY hour_unix) AS spell
    FROM wet
)
GROUP BY city, spell
