-- uses: live_forecasts
SELECT * FROM live_forecasts
