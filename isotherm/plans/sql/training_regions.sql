-- uses: cities
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.seq, b.seq AS linked,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS km
    FROM cities a
    JOIN cities b ON b.latitude BETWEEN a.latitude - 0.15 AND a.latitude + 0.15
    WHERE km <= 15
), reached AS (
    SELECT seq AS origin, seq FROM cities
    UNION
    SELECT origin, linked FROM reached JOIN links USING (seq) WHERE origin < linked
)
SELECT city, region_seq, count(*) OVER region AS region_cities,
       ceil(max(latitude) OVER region * 4) / 4 AS north,
       floor(min(longitude) OVER region * 4) / 4 AS west,
       floor(min(latitude) OVER region * 4) / 4 AS south,
       ceil(max(longitude) OVER region * 4) / 4 AS east
FROM cities
JOIN (SELECT seq, min(origin) AS region_seq FROM reached GROUP BY seq) USING (seq)
WINDOW region AS (PARTITION BY region_seq)
