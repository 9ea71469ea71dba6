-- uses: history_inputs
WITH examples AS (
    SELECT *, count(*) OVER (ORDER BY date_unix) * 5 >= count(*) OVER () * 4 AS far_enough
    FROM history_inputs
    WHERE t2m_future_1h IS NOT NULL
)
SELECT latitude, longitude, if(date_unix <= cutoff_unix, 'train', 'test') AS split,
       count(*) AS examples, min(date_unix) AS first_unix, max(date_unix) AS last_unix, cutoff_unix
FROM (SELECT *, min(date_unix) FILTER (far_enough) OVER () AS cutoff_unix FROM examples)
GROUP BY ALL
