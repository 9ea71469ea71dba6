-- uses: payloads, terms
WITH timed AS (
    SELECT *, issued_at - INTERVAL 72 HOURS AS time FROM station_commands
), entries AS (
    SELECT seq, NULL::BIGINT AS command_id, NULL AS since, name, latitude, longitude FROM stations
    UNION ALL
    SELECT NULL, command_id, time, c.name, lat, lon
    FROM timed c JOIN gazetteer g ON g.name = c.name AND lat IS NOT NULL AND lon IS NOT NULL
    WHERE command = 'add'
    QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY match_rank, place_id) = 1
), observed AS (
    SELECT response_id, command_id, coalesce(nullif(e.name, ''), 'unknown') AS city, p.latitude,
           p.longitude, numbers[3] AS wind_speed, numbers[5] AS t2m, numbers[6] * 100 AS msl,
           numbers[7] * 100 AS sp, cloud_percent / 100 AS tcc, ssrd,
           numbers[10]::BIGINT AS date_unix, floor(date_unix / 3600)::BIGINT * 3600 AS hour_unix
    FROM payloads p
    JOIN entries e ON e.latitude = p.request_lat AND e.longitude = p.request_lon
    WHERE list_count(numbers[:11]) = 11 AND coalesce(since <= received_at, true) AND NOT EXISTS (
        SELECT 1 FROM timed c
        WHERE c.command = 'remove' AND c.name = e.name AND c.time <= p.received_at
          AND coalesce(c.command_id > e.command_id, true))
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY seq NULLS LAST, command_id) = 1
), hourly AS (
    SELECT *, count(*) OVER (PARTITION BY city, hour_unix) AS records FROM observed
    QUALIFY row_number() OVER (PARTITION BY city, hour_unix ORDER BY date_unix, response_id) = 1
), inputs AS (
    SELECT *, lag(t2m, 1) OVER series AS t2m_lag_1h, lag(t2m, 2) OVER series AS t2m_lag_2h,
           lag(t2m, 3) OVER series AS t2m_lag_3h,
           lag(hour_unix, 3) OVER series = hour_unix - 3 * 3600 AS is_warm,
           sin(2 * pi() * fmod(date_unix, 86400) / 86400) AS sine_day,
           cos(2 * pi() * fmod(date_unix, 86400) / 86400) AS cosine_day,
           sin(2 * pi() * fmod(date_unix, 31536000) / 31536000) AS sine_year,
           cos(2 * pi() * fmod(date_unix, 31536000) / 31536000) AS cosine_year,
           fmod(date_unix, 86400)::BIGINT AS time_of_day,
           fmod(date_unix, 31536000)::BIGINT AS time_of_year
    FROM hourly
    WINDOW series AS (PARTITION BY city ORDER BY hour_unix)
)
SELECT city, hour_unix, records, response_id, command_id,
       if(is_warm, list_sum(list_transform(model, lambda t: t.weight * x[t.a] * x[t.b])) - 273.15,
          NULL)::FLOAT AS forecast_celsius
FROM (
    SELECT *, (SELECT list(terms) FROM terms) AS model,
           [1, latitude, longitude, wind_speed, msl, sp, ssrd, tcc, date_unix,
            sine_day, cosine_day, sine_year, cosine_year, time_of_day, time_of_year,
            t2m, t2m_lag_1h, t2m_lag_2h, t2m_lag_3h] AS x
    FROM inputs
)
