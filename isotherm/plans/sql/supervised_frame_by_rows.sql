-- uses: history
SELECT date_unix, latitude, longitude, u10, v10, t2m, msl, sp, ssrd, tcc,
       lag(t2m, 1) OVER series AS t2m_lag_1h, lag(t2m, 2) OVER series AS t2m_lag_2h,
       lag(t2m, 3) OVER series AS t2m_lag_3h, lead(t2m) OVER series AS t2m_future_1h,
       lead(date_unix) OVER series - lag(date_unix, 3) OVER series <> 4 * 3600 AS spans_gap
FROM history
WINDOW series AS (PARTITION BY latitude, longitude ORDER BY date_unix)
QUALIFY u10 + v10 + t2m + msl + sp + ssrd + tcc
        + t2m_lag_1h + t2m_lag_2h + t2m_lag_3h + t2m_future_1h IS NOT NULL
