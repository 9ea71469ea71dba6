SELECT command_id, c.name, count(place_id) AS candidates,
       first(place_id ORDER BY match_rank, place_id) AS place_id,
       first(lat ORDER BY match_rank, place_id) AS latitude,
       first(lon ORDER BY match_rank, place_id) AS longitude,
       first(place_id ORDER BY match_rank, place_id) FILTER (g.country = c.country)
           AS country_place_id
FROM station_commands c
LEFT JOIN gazetteer g ON g.name = c.name AND lat IS NOT NULL AND lon IS NOT NULL
WHERE command = 'add'
GROUP BY command_id, c.name
