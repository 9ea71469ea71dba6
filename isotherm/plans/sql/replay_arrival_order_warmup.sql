-- uses: windowed
WITH judged AS (
    SELECT *,
           coalesce(hour(moment) > coalesce(max(hour(moment)) OVER (
               PARTITION BY city_key, window_start_unix ORDER BY record_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1), false) AS accepted
    FROM windowed
), buffered AS (
    SELECT record_id, window_start_unix, city_key,
           list({'date_unix': date_unix, 't2m': t2m} ORDER BY record_id) FILTER (accepted) OVER (
               PARTITION BY city_key, window_start_unix ORDER BY record_id) AS held
    FROM judged
)
SELECT record_id, window_start_unix, city_key AS city, held[4].date_unix AS date_unix,
       held[4].t2m AS t2m, held[3].t2m AS t2m_lag_1h, held[2].t2m AS t2m_lag_2h,
       held[1].t2m AS t2m_lag_3h
FROM buffered
WHERE len(held) = 4
