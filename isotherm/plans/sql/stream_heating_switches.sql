-- uses: issued
SELECT city, hour_unix, state AS switch_to, t2m_future_1h AS forecast_t2m
FROM (
    SELECT *,
           coalesce(last_value(CASE WHEN t2m_future_1h < 278.15 THEN 'on'
                                    WHEN t2m_future_1h > 280.15 THEN 'off' END IGNORE NULLS)
                    OVER (PARTITION BY city ORDER BY hour_unix), 'off') AS state
    FROM issued
)
QUALIFY state <> lag(state, 1, 'off') OVER (PARTITION BY city ORDER BY hour_unix)
