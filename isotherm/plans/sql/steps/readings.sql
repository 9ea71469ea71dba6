-- uses: records
SELECT *
FROM records
WHERE city IS NOT NULL AND date_unix IS NOT NULL AND t2m IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, hour_unix ORDER BY date_unix, record_id) = 1
