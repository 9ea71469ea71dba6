-- uses: cells, history
SELECT date_unix, latitude, longitude, variable, coalesce(c.grid_value, h.grid_value) AS grid_value,
       if(c.grid_value IS NULL, 'stored', 'download') AS origin
FROM cells c
FULL JOIN (
    SELECT date_unix, latitude, longitude,
           unnest(['10u', '10v', '2t', 'msl', 'sp', 'ssrd', 'tcc']) AS variable,
           unnest([u10, v10, t2m, msl, sp, ssrd, tcc]) AS grid_value
    FROM history
) h USING (date_unix, latitude, longitude, variable)
WHERE coalesce(c.grid_value, h.grid_value) IS NOT NULL
