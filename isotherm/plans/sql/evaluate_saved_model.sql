-- uses: scored_history
SELECT coalesce(utc_day, 'all') AS period, count(*) AS examples,
       avg(prediction - t2m_future_1h) AS bias,
       sqrt(avg(pow(prediction - t2m_future_1h, 2))) AS rmse,
       CASE WHEN min(t2m_future_1h) < max(t2m_future_1h)
            THEN 1 - avg(pow(prediction - t2m_future_1h, 2)) / var_pop(t2m_future_1h) END AS r2,
       sqrt(avg(pow(t2m - t2m_future_1h, 2))) AS baseline_rmse
FROM (
    SELECT *, strftime(make_timestamp(date_unix * 1000000), '%Y-%m-%d') AS utc_day
    FROM scored_history
)
WHERE t2m_future_1h IS NOT NULL
GROUP BY ROLLUP (utc_day)
