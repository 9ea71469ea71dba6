-- uses: history
SELECT latitude, longitude, date_unix + 3600 AS first_missing_unix,
       (lead(date_unix) OVER series - date_unix) // 3600 - 1 AS hours_missing,
       lead(row_no) OVER series - row_no - 1 AS rows_without_t2m
FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY date_unix) AS row_no
    FROM history
)
WHERE t2m IS NOT NULL
WINDOW series AS (PARTITION BY latitude, longitude ORDER BY date_unix)
QUALIFY hours_missing > 0
