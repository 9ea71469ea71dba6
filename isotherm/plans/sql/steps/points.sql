-- uses: marked_messages
SELECT *
FROM (
    SELECT path, message_no, unnest(range(1, len(grid_values) + 1))::INTEGER AS point_no, date_unix,
           variable, unnest(latitudes) AS latitude, unnest(longitudes) AS longitude,
           unnest(grid_values) AS grid_value
    FROM marked_messages
    WHERE intact
)
WHERE latitude + longitude + grid_value IS NOT NULL
