-- uses: issued, readings
SELECT f.city, f.hour_unix, f.t2m_future_1h AS forecast_t2m, r.t2m AS observed_t2m,
       f.t2m_future_1h - r.t2m AS error, r.tcc, r.moment
FROM issued f
JOIN readings r ON r.city = f.city AND r.hour_unix = f.hour_unix + 3600
