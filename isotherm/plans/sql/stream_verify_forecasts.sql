-- uses: verified
SELECT city, hour_unix, forecast_t2m, observed_t2m, error FROM verified
