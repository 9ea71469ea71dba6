WITH located AS (
    SELECT command_id, c.name, c.country, lat, lon
    FROM station_commands c
    JOIN gazetteer g ON g.name = c.name AND lat IS NOT NULL AND lon IS NOT NULL
    WHERE command = 'add'
    QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY match_rank, place_id) = 1
), entries AS (
    SELECT seq, NULL::BIGINT AS command_id, name, country, latitude, longitude, altitude
    FROM stations
    UNION ALL
    SELECT NULL, command_id, name, country, lat, lon, elevation
    FROM located
    LEFT JOIN elevations
      ON floor(100 * latitude + 0.5) = floor(100 * lat + 0.5)
     AND floor(100 * longitude + 0.5) = floor(100 * lon + 0.5)
    QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY sample_id) = 1
)
SELECT row_number() OVER (ORDER BY seq NULLS LAST, command_id) AS list_position, *
FROM entries e
WHERE NOT EXISTS (
    SELECT 1 FROM station_commands c
    WHERE c.command = 'remove' AND c.name = e.name
      AND (e.command_id IS NULL OR c.command_id > e.command_id))
