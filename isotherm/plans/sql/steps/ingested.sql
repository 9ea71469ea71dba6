-- uses: payloads
SELECT response_id, nullif(s.name, '') AS city, p.longitude, p.latitude,
       numbers[3] AS wind_speed, numbers[4] AS wind_deg, numbers[5] AS t2m,
       numbers[6] * 100 AS msl, numbers[7] * 100 AS sp, numbers[8] AS humidity,
       cloud_percent / 100 AS tcc, coalesce(numbers[12], 0) + coalesce(numbers[13], 0) AS tp, ssrd,
       numbers[10]::BIGINT AS date_unix, make_timestamp(numbers[10]::BIGINT * 1000000) AS event_time
FROM payloads p
JOIN stations s ON s.latitude = p.request_lat AND s.longitude = p.request_lon
WHERE list_count(numbers[:11]) = 11
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY s.seq) = 1
