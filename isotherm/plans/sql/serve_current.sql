-- uses: records
SELECT record_id,
       make_timestamp(coalesce(stamp_unix * 1000000, epoch_us(received_at))) AS event_time,
       date_unix, city,
       if(longitude IS NULL, NULL, latitude) AS location_lat,
       if(latitude IS NULL, NULL, longitude) AS location_lon,
       wind_speed::FLOAT AS wind_speed, wind_deg::FLOAT AS wind_deg,
       (t2m - 273.15)::FLOAT AS t2m_celsius, msl::FLOAT AS msl, sp::FLOAT AS sp,
       humidity::FLOAT AS humidity, tcc::FLOAT AS tcc, tp::FLOAT AS tp, ssrd::FLOAT AS ssrd
FROM records
