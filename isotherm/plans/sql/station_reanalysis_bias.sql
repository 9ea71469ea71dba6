-- uses: readings, history
SELECT city, measure, count(*) AS pairs, avg(live - grid) AS bias,
       sqrt(avg(pow(live - grid, 2))) AS rmse,
       CASE WHEN min(live) < max(live) AND min(grid) < max(grid) THEN corr(live, grid) END
           AS correlation
FROM (
    SELECT city, unnest(['t2m', 'msl', 'sp', 'ssrd', 'tcc', 'wind_speed']) AS measure,
           unnest([r.t2m, r.msl, r.sp, r.ssrd, r.tcc, r.wind_speed]) AS live,
           unnest([h.t2m, h.msl, h.sp, h.ssrd, h.tcc, h.wind_speed]) AS grid
    FROM readings r
    JOIN history h
      ON h.date_unix = r.hour_unix
     AND h.latitude = floor(4 * r.latitude + 0.5) / 4
     AND h.longitude = floor(4 * r.longitude + 0.5) / 4
)
WHERE live IS NOT NULL AND grid IS NOT NULL
GROUP BY city, measure
