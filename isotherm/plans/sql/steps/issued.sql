-- The last revision of each city's forecast in every hour.
SELECT *, floor(date_unix / 3600)::BIGINT * 3600 AS hour_unix
FROM forecasts
WHERE city IS NOT NULL AND date_unix IS NOT NULL AND t2m_future_1h IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, floor(date_unix / 3600) ORDER BY record_id DESC) = 1
