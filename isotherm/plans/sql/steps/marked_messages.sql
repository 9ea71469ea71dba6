-- The messages of grid files with their time, their variable and whether they precede any damage.
WITH decoded AS (
    SELECT *,
           epoch(try_strptime(printf('%08d %04d', data_date, data_time), '%Y%m%d %H%M'))::BIGINT
               + 3600 * CASE WHEN regexp_full_match(step_range, '([0-9]+-)?[0-9]+')
                             THEN try_cast(split_part(step_range, '-', -1) AS BIGINT) END
               AS date_unix,
           if(level <> 0, short_name || '_level_' || level, short_name) AS variable
    FROM grid_messages
    WHERE ends_with(path, '.grib')
), judged AS (
    SELECT *,
           min(message_no) FILTER (
               (date_unix IS NOT NULL AND short_name IS NOT NULL
                AND len(latitudes) = len(grid_values)
                AND len(longitudes) = len(grid_values)) IS NOT TRUE
           ) OVER (PARTITION BY path) AS failed_message_no
    FROM decoded
)
SELECT *, coalesce(message_no < failed_message_no, true) AS intact FROM judged
