-- uses: feature_objects
WITH sent AS (
    SELECT key AS field_name, type FROM feature_objects, json_each(record_value)
), declared AS (
    SELECT unnest(['latitude', 'longitude', 'date_unix', 'wind_speed', 'msl', 'tcc', 'ssrd', 'sp',
                   'city', 'humidity', '2t', '2t_lag_1h', '2t_lag_2h', '2t_lag_3h', 'timestamp'])
               AS field_name
)
SELECT field_name, count(declared.field_name) > 0 AS is_declared,
       count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS as_number,
       count(*) FILTER (type = 'VARCHAR') AS as_string,
       count(*) FILTER (type = 'NULL') AS as_null,
       count(*) FILTER (type IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS as_other,
       (SELECT count(*) FROM feature_objects) - count(type) AS absent
FROM sent
FULL JOIN declared USING (field_name)
GROUP BY field_name
