-- uses: verified
SELECT f.city, f.hour_unix, count(error)::INTEGER AS recent_pairs,
       coalesce(avg(error), 0) AS correction, t2m_future_1h - correction AS corrected_t2m
FROM issued f
LEFT JOIN verified v
  ON v.city = f.city AND v.hour_unix BETWEEN f.hour_unix - 24 * 3600 AND f.hour_unix - 3600
GROUP BY f.city, f.hour_unix, t2m_future_1h
