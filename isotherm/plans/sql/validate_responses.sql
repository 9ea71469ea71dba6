-- uses: payloads
SELECT response_id,
       CASE WHEN body IS NULL THEN 'refused'
            WHEN object IS NULL THEN 'malformed'
            WHEN len(missing) > 0 THEN 'incomplete'
            WHEN EXISTS (SELECT 1 FROM stations s
                         WHERE s.latitude = request_lat AND s.longitude = request_lon) THEN 'valid'
            ELSE 'unknown_station' END AS status,
       CASE WHEN object IS NOT NULL AND len(missing) > 0
            THEN array_to_string(missing, ',') END AS missing_fields
FROM (
    SELECT *,
           list_filter(['coord.lon', 'coord.lat', 'wind.speed', 'wind.deg', 'main.temp',
                        'main.sea_level', 'main.grnd_level', 'main.humidity', 'clouds.all', 'dt',
                        'timezone'], lambda p, i: numbers[i] IS NULL) AS missing
    FROM payloads
)
