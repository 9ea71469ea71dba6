-- uses: records
SELECT * REPLACE (city_key AS city), count(*) OVER (PARTITION BY city_key, hour_unix) AS records
FROM records
WHERE date_unix IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_key, hour_unix ORDER BY date_unix, record_id) = 1
