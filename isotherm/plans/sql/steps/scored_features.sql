-- uses: feature_objects, terms
WITH listed AS (
    SELECT record_id, record_value ->> 'city' AS city,
           list_transform(
               json_extract(record_value, ['/latitude', '/longitude', '/date_unix', '/wind_speed',
                                           '/msl', '/sp', '/ssrd', '/tcc', '/2t', '/2t_lag_1h',
                                           '/2t_lag_2h', '/2t_lag_3h']),
               lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                              THEN try_cast(v AS DOUBLE) END) AS n
    FROM feature_objects
), inputs AS (
    SELECT record_id, city, n[1] AS latitude, n[2] AS longitude, n[3]::BIGINT AS date_unix,
           n[4] AS wind_speed, n[5] AS msl, n[6] AS sp, n[7] AS ssrd, n[8] AS tcc, n[9] AS t2m,
           n[10] AS t2m_lag_1h, n[11] AS t2m_lag_2h, n[12] AS t2m_lag_3h,
           sin(2 * pi() * fmod(date_unix, 86400) / 86400) AS sine_day,
           cos(2 * pi() * fmod(date_unix, 86400) / 86400) AS cosine_day,
           sin(2 * pi() * fmod(date_unix, 31536000) / 31536000) AS sine_year,
           cos(2 * pi() * fmod(date_unix, 31536000) / 31536000) AS cosine_year,
           fmod(date_unix, 86400)::BIGINT AS time_of_day,
           fmod(date_unix, 31536000)::BIGINT AS time_of_year
    FROM listed
    WHERE list_count(n) = 12
)
SELECT record_id, city, latitude, longitude, date_unix, date_unix + 3600 AS valid_unix,
       make_timestamp(date_unix * 1000000) AS event_time,
       list_sum(list_transform(model, lambda t: t.weight * x[t.a] * x[t.b])) AS t2m_future_1h
FROM (
    SELECT *, (SELECT list(terms) FROM terms) AS model,
           [1, latitude, longitude, wind_speed, msl, sp, ssrd, tcc, date_unix,
            sine_day, cosine_day, sine_year, cosine_year, time_of_day, time_of_year,
            t2m, t2m_lag_1h, t2m_lag_2h, t2m_lag_3h] AS x
    FROM inputs
)
