-- uses: readings
SELECT r.city, r.hour_unix, (count(*) OVER span)::INTEGER AS hours,
       avg(r.t2m) OVER span AS mean_t2m,
       min(r.t2m) OVER span AS min_t2m, max(r.t2m) OVER span AS max_t2m,
       r.t2m - d.t2m AS t2m_change_24h, r.msl - p.msl AS msl_change_3h
FROM readings r
LEFT JOIN readings d ON d.city = r.city AND d.hour_unix = r.hour_unix - 24 * 3600
LEFT JOIN readings p ON p.city = r.city AND p.hour_unix = r.hour_unix - 3 * 3600
WINDOW span AS (PARTITION BY r.city ORDER BY r.hour_unix RANGE 23 * 3600 PRECEDING)
