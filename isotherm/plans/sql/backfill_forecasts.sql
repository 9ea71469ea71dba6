-- uses: reading_inputs, terms
SELECT city, hour_unix, date_unix, date_unix + 3600 AS valid_unix, latitude, longitude,
       list_sum(list_transform(model, lambda t: t.weight * x[t.a] * x[t.b])) - 273.15
           AS forecast_celsius
FROM (
    SELECT *, (SELECT list(terms) FROM terms) AS model,
           [1, latitude, longitude, wind_speed, msl, sp, ssrd, tcc, date_unix,
            sine_day, cosine_day, sine_year, cosine_year, time_of_day, time_of_year,
            t2m, t2m_lag_1h, t2m_lag_2h, t2m_lag_3h] AS x
    FROM reading_inputs
)
