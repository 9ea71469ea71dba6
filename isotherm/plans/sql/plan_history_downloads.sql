-- uses: history
WITH box AS (
    SELECT floor(4 * min(latitude))::INTEGER AS south, ceil(4 * max(latitude))::INTEGER AS north,
           floor(4 * min(longitude))::INTEGER AS west, ceil(4 * max(longitude))::INTEGER AS east
    FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), grid AS (
    SELECT latitude, unnest(range(west, east + 1)) / 4 AS longitude
    FROM (SELECT *, unnest(range(south, north + 1)) / 4 AS latitude FROM box)
), calendar AS (
    SELECT make_timestamp(hour * 1000000)::DATE AS day, count(*) AS hours,
           strftime(day, '%Y-%m') AS utc_month, 1::BIGINT << day(day) AS day_bit
    FROM (SELECT unnest(range(min(date_unix), max(date_unix) + 1, 3600)) AS hour FROM history)
    GROUP BY day
), held AS (
    SELECT latitude, longitude, moment::DATE AS day,
           [count(u10), count(v10), count(t2m), count(msl), count(sp), count(ssrd), count(tcc)] AS n
    FROM history GROUP BY ALL
), lacking AS (
    -- Days and measures are bits from 1. A point without any history lacks its months whole.
    SELECT latitude, longitude, utc_month, day_bit, 7 * hours - coalesce(list_sum(n), 0) AS missing,
           list_sum(list_transform(n, lambda c, i: (c < hours)::INTEGER << i))::INTEGER AS measures
    FROM (SELECT * FROM grid SEMI JOIN held USING (latitude, longitude))
    CROSS JOIN calendar LEFT JOIN held USING (latitude, longitude, day)
    UNION ALL
    SELECT *, NULL
    FROM (SELECT * FROM grid ANTI JOIN held USING (latitude, longitude))
    CROSS JOIN (SELECT utc_month, bit_or(day_bit), 7 * sum(hours) FROM calendar GROUP BY utc_month)
), tiles AS (
    SELECT floor(latitude)::INTEGER AS tile_lat, floor(longitude)::INTEGER AS tile_lon, utc_month,
           sum(missing)::BIGINT AS missing_values, max(latitude) AS north,
           min(longitude) AS west, min(latitude) AS south, max(longitude) AS east,
           bit_or(day_bit) AS day_bits, bit_or(coalesce(measures, 254)) AS measure_bits
    FROM lacking
    WHERE missing > 0
    GROUP BY tile_lat, tile_lon, utc_month
)
SELECT * EXCLUDE (day_bits, measure_bits),
       array_to_string([printf('%02d', d) FOR d IN range(1, 32) IF (day_bits >> d) & 1 = 1], ',')
           AS days,
       array_to_string(list_filter(
           ['10m_u_component_of_wind', '10m_v_component_of_wind', '2m_temperature',
            'mean_sea_level_pressure', 'surface_pressure', 'surface_solar_radiation_downwards',
            'total_cloud_cover'], lambda name, i: (measure_bits >> i) & 1 = 1), ',') AS variables
FROM tiles
