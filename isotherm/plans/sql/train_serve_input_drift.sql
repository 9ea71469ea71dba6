-- uses: history, readings
WITH both_sides AS (
    SELECT false AS live, [t2m, msl, sp, ssrd, tcc, wind_speed] AS measured FROM history
    UNION ALL
    SELECT true, [t2m, msl, sp, ssrd, tcc, wind_speed] FROM readings
), long_form AS (
    SELECT live, unnest(['t2m', 'msl', 'sp', 'ssrd', 'tcc', 'wind_speed']) AS measure,
           unnest(measured) AS x
    FROM both_sides
), ranked AS (
    SELECT *,
           count(x) FILTER (live) OVER so_far / nullif(count(x) FILTER (live) OVER whole, 0)
           - count(x) FILTER (NOT live) OVER so_far
             / nullif(count(x) FILTER (NOT live) OVER whole, 0)
               AS difference,
           x NOT BETWEEN min(x) FILTER (NOT live) OVER whole AND max(x) FILTER (NOT live) OVER whole
               AS outside
    FROM long_form
    WINDOW whole AS (PARTITION BY measure), so_far AS (PARTITION BY measure ORDER BY x)
)
SELECT measure,
       count(x) FILTER (NOT live) AS history_count, count(x) FILTER (live) AS live_count,
       avg(x) FILTER (NOT live) AS history_mean, avg(x) FILTER (live) AS live_mean,
       stddev_samp(x) FILTER (NOT live) AS history_std, stddev_samp(x) FILTER (live) AS live_std,
       max(abs(difference)) AS cdf_distance, sum(outside::INTEGER)::BIGINT AS live_outside
FROM ranked
GROUP BY measure
