-- uses: records
SELECT *
FROM (
    SELECT *, (floor(event_unix / 3600)::BIGINT - unnest(range(5))) * 3600 AS window_start_unix
    FROM records
)
WHERE event_unix < window_start_unix + 280 * 60
