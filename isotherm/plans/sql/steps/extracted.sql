-- uses: cells
SELECT request_id, filename, date_unix, latitude, longitude, variable, grid_value
FROM extract_requests
JOIN (SELECT *, make_timestamp(date_unix * 1000000) AS moment FROM cells)
  ON latitude BETWEEN area[3] AND area[1] AND longitude BETWEEN area[2] AND area[4]
WHERE len(area) = 4
  AND list_contains(years, strftime(moment, '%Y'))
  AND list_contains(months, strftime(moment, '%m'))
  AND list_contains(days, strftime(moment, '%d'))
  AND list_contains(times, strftime(moment, '%H:%M'))
  AND list_contains(variables, CASE variable
      WHEN '10u' THEN '10m_u_component_of_wind'
      WHEN '10v' THEN '10m_v_component_of_wind'
      WHEN '2t' THEN '2m_temperature'
      WHEN 'msl' THEN 'mean_sea_level_pressure'
      WHEN 'sp' THEN 'surface_pressure'
      WHEN 'ssrd' THEN 'surface_solar_radiation_downwards'
      WHEN 'tcc' THEN 'total_cloud_cover' END)
