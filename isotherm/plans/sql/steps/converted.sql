-- uses: cells
SELECT date_unix, latitude, longitude,
       max(grid_value) FILTER (variable = '10u') AS u10,
       max(grid_value) FILTER (variable = '10v') AS v10,
       max(grid_value) FILTER (variable = '2t') AS t2m,
       max(grid_value) FILTER (variable = 'msl') AS msl,
       max(grid_value) FILTER (variable = 'sp') AS sp,
       max(grid_value) FILTER (variable = 'ssrd') AS ssrd,
       max(grid_value) FILTER (variable = 'tcc') AS tcc
FROM cells
GROUP BY date_unix, latitude, longitude
