SELECT seq, row_number() OVER (ORDER BY seq) AS list_position,
       name, country, latitude, longitude, altitude, count(*) OVER () AS station_count,
       coalesce(min(latitude) OVER (), 0) AS min_latitude,
       coalesce(max(latitude) OVER (), 0) AS max_latitude,
       coalesce(min(longitude) OVER (), 0) AS min_longitude,
       coalesce(max(longitude) OVER (), 0) AS max_longitude
FROM stations
