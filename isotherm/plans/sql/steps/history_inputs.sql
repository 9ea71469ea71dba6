-- uses: history
SELECT *
FROM (
    SELECT latitude, longitude, wind_speed, msl, sp, ssrd, tcc, date_unix,
           sin(2 * pi() * fmod(date_unix, 86400) / 86400) AS sine_day,
           cos(2 * pi() * fmod(date_unix, 86400) / 86400) AS cosine_day,
           sin(2 * pi() * fmod(date_unix, 31536000) / 31536000) AS sine_year,
           cos(2 * pi() * fmod(date_unix, 31536000) / 31536000) AS cosine_year,
           fmod(date_unix, 86400)::BIGINT AS time_of_day,
           fmod(date_unix, 31536000)::BIGINT AS time_of_year,
           t2m,
           max(t2m) OVER (series RANGE BETWEEN 3600 PRECEDING AND 3600 PRECEDING) AS t2m_lag_1h,
           max(t2m) OVER (series RANGE BETWEEN 7200 PRECEDING AND 7200 PRECEDING) AS t2m_lag_2h,
           max(t2m) OVER (series RANGE BETWEEN 10800 PRECEDING AND 10800 PRECEDING) AS t2m_lag_3h,
           max(t2m) OVER (series RANGE BETWEEN 3600 FOLLOWING AND 3600 FOLLOWING) AS t2m_future_1h
    FROM history
    WINDOW series AS (PARTITION BY latitude, longitude ORDER BY date_unix)
)
WHERE wind_speed + msl + sp + ssrd + tcc + t2m + t2m_lag_1h + t2m_lag_2h + t2m_lag_3h IS NOT NULL
