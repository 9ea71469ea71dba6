-- uses: records
SELECT record_id, city_key, coalesce(moment, make_timestamp(epoch_us(received_at))) AS event_time,
       coalesce(hour(moment), -1)::INTEGER AS utc_hour,
       strftime(moment, '%Y-%m-%dT%H:%M:%S') AS iso_text,
       strftime(moment, '%H:%M:%S') AS clock_text,
       stamp_unix - date_unix AS stamp_offset_seconds
FROM records
