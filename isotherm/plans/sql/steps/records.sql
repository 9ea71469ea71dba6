-- The observations with their stream key, their event time and the time that their text states.
SELECT *,
       coalesce(city, 'unknown') AS city_key,
       coalesce(date_unix, floor(epoch_us(received_at) / 1e6)::BIGINT) AS event_unix,
       floor(date_unix / 3600)::BIGINT * 3600 AS hour_unix,
       make_timestamp(date_unix * 1000000) AS moment,
       CASE WHEN regexp_full_match(
                acquisition_timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
            THEN epoch(try_strptime(acquisition_timestamp[:19], '%Y-%m-%dT%H:%M:%S'))::BIGINT
                 - coalesce(try_cast(acquisition_timestamp[20] || '1' AS INTEGER)
                            * (try_cast(acquisition_timestamp[21:22] AS INTEGER) * 3600
                               + try_cast(acquisition_timestamp[24:25] AS INTEGER) * 60), 0)
       END AS stamp_unix
FROM observations
