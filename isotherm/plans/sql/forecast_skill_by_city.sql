-- uses: verified
SELECT city, count(*) AS cases, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, sqrt(avg(pow(t2m - observed_t2m, 2))) AS baseline_rmse,
       1 - rmse / nullif(baseline_rmse, 0) AS skill
FROM verified
JOIN readings USING (city, hour_unix)
GROUP BY city
