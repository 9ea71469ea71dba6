-- uses: samples
SELECT city, hour_unix, record_id, date_unix, t2m, records FROM samples
