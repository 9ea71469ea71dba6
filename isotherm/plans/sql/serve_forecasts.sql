SELECT city, hour_unix, record_id, make_timestamp(date_unix * 1000000) AS event_time, date_unix,
       date_unix + 3600 AS valid_unix,
       if(longitude IS NULL, NULL, latitude) AS location_lat,
       if(latitude IS NULL, NULL, longitude) AS location_lon,
       (t2m_future_1h - 273.15)::FLOAT AS forecast_celsius
FROM (
    SELECT * REPLACE (coalesce(city, 'unknown') AS city),
           floor(date_unix / 3600)::BIGINT * 3600 AS hour_unix
    FROM forecasts
    WHERE date_unix IS NOT NULL AND t2m_future_1h IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY city, hour_unix ORDER BY record_id DESC) = 1
