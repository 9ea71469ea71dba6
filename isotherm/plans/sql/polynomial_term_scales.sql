-- uses: history_inputs
WITH later AS (
    SELECT unnest(range(1, 19)) AS b,
           [1, latitude, longitude, wind_speed, msl, sp, ssrd, tcc, date_unix,
            sine_day, cosine_day, sine_year, cosine_year, time_of_day, time_of_year,
            t2m, t2m_lag_1h, t2m_lag_2h, t2m_lag_3h] AS x
    FROM history_inputs
    WHERE t2m_future_1h IS NOT NULL
), products AS (
    SELECT b, unnest(range(0, b + 1)) AS a, unnest(x[:b + 1]) * x[b + 1] AS product FROM later
), measured AS (
    SELECT a, b, count(*) AS examples, favg(product) AS term_mean,
           if(min(product) = max(product), 0, stddev_samp(product)) AS std_dev,
           ['latitude', 'longitude', 'wind_speed', 'msl', 'sp', 'ssrd', 'tcc', 'date_unix',
            'sine_day', 'cosine_day', 'sine_year', 'cosine_year', 'time_of_day', 'time_of_year',
            't2m', 't2m_lag_1h', 't2m_lag_2h', 't2m_lag_3h'] AS names
    FROM products
    GROUP BY a, b
)
SELECT (b * (b + 1) // 2 + a)::INTEGER AS term_no, names[if(a = 0, b, a)] AS factor_a,
       if(a = 0, NULL, names[b]) AS factor_b, examples, term_mean, std_dev,
       if(std_dev = 0, 0, term_mean / std_dev) AS scaled_mean
FROM measured
