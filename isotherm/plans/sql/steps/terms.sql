-- The model's terms, with each factor as a position in the list of 1 and the 18 inputs.
SELECT coalesce(list_position(names, factor_a), 0) + 1 AS a,
       coalesce(list_position(names, factor_b), 0) + 1 AS b,
       coefficient / std_dev AS weight
FROM (
    SELECT *,
           ['latitude', 'longitude', 'wind_speed', 'msl', 'sp', 'ssrd', 'tcc', 'date_unix',
            'sine_day', 'cosine_day', 'sine_year', 'cosine_year', 'time_of_day', 'time_of_year',
            't2m', 't2m_lag_1h', 't2m_lag_2h', 't2m_lag_3h'] AS names
    FROM model_terms
)
WHERE std_dev <> 0
