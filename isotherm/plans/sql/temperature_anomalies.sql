-- uses: history
SELECT date_unix, latitude, longitude, count(*) OVER alike AS peers,
       avg(t2m) OVER alike AS normal_t2m, t2m - avg(t2m) OVER alike AS anomaly,
       CASE WHEN min(t2m) OVER alike < max(t2m) OVER alike
            THEN (t2m - avg(t2m) OVER alike) / stddev_samp(t2m) OVER alike END AS z_score
FROM history
WHERE t2m IS NOT NULL
WINDOW alike AS (PARTITION BY latitude, longitude, month(moment), hour(moment))
