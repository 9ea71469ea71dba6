-- uses: ingested, terms
WITH keyed AS (
    SELECT * REPLACE (coalesce(city, 'unknown') AS city),
           floor(date_unix / 3600)::BIGINT * 3600 AS hour_unix
    FROM ingested
), hourly AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY city, hour_unix ORDER BY date_unix, response_id) = 1
), inputs AS (
    SELECT *, lag(t2m, 1) OVER series AS t2m_lag_1h, lag(t2m, 2) OVER series AS t2m_lag_2h,
           lag(t2m, 3) OVER series AS t2m_lag_3h,
           sin(2 * pi() * fmod(date_unix, 86400) / 86400) AS sine_day,
           cos(2 * pi() * fmod(date_unix, 86400) / 86400) AS cosine_day,
           sin(2 * pi() * fmod(date_unix, 31536000) / 31536000) AS sine_year,
           cos(2 * pi() * fmod(date_unix, 31536000) / 31536000) AS cosine_year,
           fmod(date_unix, 86400)::BIGINT AS time_of_day,
           fmod(date_unix, 31536000)::BIGINT AS time_of_year
    FROM hourly
    WINDOW series AS (PARTITION BY city ORDER BY hour_unix)
    QUALIFY lag(hour_unix, 3) OVER series = hour_unix - 3 * 3600
)
SELECT city, hour_unix, date_unix, date_unix + 3600 AS valid_unix, latitude AS location_lat,
       longitude AS location_lon, (t2m - 273.15)::FLOAT AS t2m_celsius,
       (list_sum(list_transform(model, lambda t: t.weight * x[t.a] * x[t.b])) - 273.15)::FLOAT
           AS forecast_celsius
FROM (
    SELECT *, (SELECT list(terms) FROM terms) AS model,
           [1, latitude, longitude, wind_speed, msl, sp, ssrd, tcc, date_unix,
            sine_day, cosine_day, sine_year, cosine_year, time_of_day, time_of_year,
            t2m, t2m_lag_1h, t2m_lag_2h, t2m_lag_3h] AS x
    FROM inputs
)
