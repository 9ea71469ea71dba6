SELECT seq, sample_id, elevation, coalesce(s.altitude, elevation) AS altitude
FROM stations s
LEFT JOIN elevations e
  ON floor(100 * s.latitude + 0.5) = floor(100 * e.latitude + 0.5)
 AND floor(100 * s.longitude + 0.5) = floor(100 * e.longitude + 0.5)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY sample_id) = 1
