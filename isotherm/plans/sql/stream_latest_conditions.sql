WITH observed AS (
    SELECT city, date_unix AS observed_unix, t2m - 273.15 AS t2m_celsius, humidity, wind_speed
    FROM observations
    WHERE city IS NOT NULL AND date_unix IS NOT NULL AND t2m IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY date_unix DESC, record_id DESC) = 1
), expected AS (
    SELECT city, date_unix + 3600 AS valid_unix, t2m_future_1h - 273.15 AS forecast_celsius
    FROM forecasts
    WHERE city IS NOT NULL AND date_unix IS NOT NULL AND t2m_future_1h IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY date_unix DESC, record_id DESC) = 1
)
SELECT * FROM observed FULL JOIN expected USING (city)
