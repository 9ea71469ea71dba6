-- uses: samples
SELECT city, hour_unix, date_unix, latitude, longitude, wind_speed, msl, tcc, tp, sp, ssrd,
       humidity, t2m, lag(t2m, 1) OVER series AS t2m_lag_1h, lag(t2m, 2) OVER series AS t2m_lag_2h,
       lag(t2m, 3) OVER series AS t2m_lag_3h
FROM samples
WINDOW series AS (PARTITION BY city ORDER BY hour_unix)
QUALIFY lag(hour_unix, 3) OVER series = hour_unix - 3 * 3600
