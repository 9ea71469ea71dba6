-- uses: readings
SELECT tile_degrees, floor(latitude / tile_degrees)::INTEGER AS tile_row,
       floor(longitude / tile_degrees)::INTEGER AS tile_column, hour_unix, count(*) AS cities,
       avg(t2m - 273.15) AS mean_celsius, min(t2m - 273.15) AS min_celsius,
       max(t2m - 273.15) AS max_celsius
FROM (SELECT *, unnest([4, 1, 0.25])::DOUBLE AS tile_degrees FROM readings)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
