-- The numbers in each response's body, with its local time and solar energy.
WITH objects AS (
    -- DuckDB alone would accept trailing commas and NaN.
    SELECT *,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'),
                                        ',\s*[}\]]|NaN|Inf')
                THEN body END AS object
    FROM responses
), listed AS (
    SELECT *,
           list_transform(
               json_extract(object, ['coord.lon', 'coord.lat', 'wind.speed', 'wind.deg',
                                     'main.temp', 'main.sea_level', 'main.grnd_level',
                                     'main.humidity', 'clouds.all', 'dt', 'timezone',
                                     'rain.1h', 'snow.1h'].list_transform(lambda p: '$.' || p)),
               lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                              THEN try_cast(v AS DOUBLE) END) AS numbers
    FROM objects
), named AS (
    SELECT *, numbers[1] AS longitude, numbers[2] AS latitude, numbers[9] AS cloud_percent,
           make_timestamp((numbers[10] + numbers[11])::BIGINT * 1000000) AS local_time,
           dayofyear(local_time)::INTEGER AS day_of_year,
           epoch(local_time::TIME) / 3600 AS local_hour,
           radians(23.45 * sin(radians(360 / 365 * (284 + day_of_year)))) AS declination,
           3600 * 1366.9 * (1 - 0.75 * pow(cloud_percent / 100, 3))
               * (sin(radians(latitude)) * sin(declination)
                  + cos(radians(latitude)) * cos(declination)
                    * cos(radians(15 * (local_hour - 12))))
               AS energy
    FROM listed
)
SELECT *, CASE WHEN energy < 0 THEN 0 ELSE energy END AS ssrd FROM named
