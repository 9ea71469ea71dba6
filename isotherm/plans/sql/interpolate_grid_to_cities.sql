-- uses: cities, history
SELECT city, date_unix,
       sum(t2m * (1 - 4 * abs(c.latitude - h.latitude)) * (1 - 4 * abs(c.longitude - h.longitude)))
           AS t2m
FROM (SELECT *, unnest([0, 0, 1, 1]) AS north, unnest([0, 1, 0, 1]) AS east FROM cities) c
JOIN history h
  ON h.latitude = (floor(c.latitude * 4) + north) / 4
 AND h.longitude = (floor(c.longitude * 4) + east) / 4
GROUP BY city, date_unix
HAVING count(h.t2m) = 4
