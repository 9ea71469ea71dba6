-- uses: readings
SELECT utc_day, ranking,
       row_number() OVER (PARTITION BY utc_day, ranking ORDER BY direction * kelvin, city)::INTEGER
           AS place,
       city, kelvin - 273.15 AS t2m_celsius
FROM (
    SELECT moment::DATE AS utc_day, city, unnest(['warmest', 'coldest']) AS ranking,
           unnest([-1, 1]) AS direction, unnest([max(t2m), min(t2m)]) AS kelvin
    FROM readings
    GROUP BY utc_day, city
)
QUALIFY place <= 10
