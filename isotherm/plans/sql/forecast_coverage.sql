-- uses: records
WITH due AS (
    SELECT city, hour_unix, true AS is_due
    FROM records
    WHERE city IS NOT NULL AND hour_unix IS NOT NULL
    GROUP BY city, hour_unix
    QUALIFY count(*) OVER (PARTITION BY city ORDER BY hour_unix RANGE 3 * 3600 PRECEDING) = 4
), sent AS (
    SELECT city, floor(date_unix / 3600)::BIGINT * 3600 AS hour_unix, count(*) AS copies
    FROM forecasts
    WHERE city IS NOT NULL AND date_unix IS NOT NULL
    GROUP BY ALL
)
SELECT city, make_timestamp(hour_unix * 1000000)::DATE AS utc_day,
       count(is_due) AS due_hours, count(copies) AS issued_hours,
       count(*) FILTER (copies IS NULL) AS missed_hours,
       count(*) FILTER (is_due IS NULL) AS unexpected_hours,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeats
FROM due
FULL JOIN sent USING (city, hour_unix)
GROUP BY 1, 2
