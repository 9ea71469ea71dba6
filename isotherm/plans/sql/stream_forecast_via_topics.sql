-- uses: live_forecasts
SELECT * EXCLUDE (t2m_celsius) FROM live_forecasts
