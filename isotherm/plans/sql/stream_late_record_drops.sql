-- uses: windowed
SELECT record_id, city_key AS city, event_unix, stream_unix, count(*)::INTEGER AS windows_total,
       (count(*) FILTER (window_start_unix + 280 * 60 <= stream_unix))::INTEGER AS windows_dropped
FROM (SELECT *, max(event_unix) OVER (ORDER BY record_id) AS stream_unix FROM windowed)
GROUP BY record_id, city_key, event_unix, stream_unix
HAVING windows_dropped > 0
