-- uses: scored_history
SELECT date_unix, latitude, longitude, t2m, prediction, t2m_future_1h
FROM scored_history
ORDER BY date_unix, latitude, longitude
LIMIT 10
