SELECT seq, name_key, count(*) OVER (PARTITION BY name_key) AS entries,
       first_value(seq) OVER namesakes AS first_seq,
       name = first_value(name) OVER namesakes AS same_spelling,
       coalesce(latitude = first_value(latitude) OVER namesakes
                AND longitude = first_value(longitude) OVER namesakes, false) AS same_place
FROM (SELECT *, lower(trim(nfc_normalize(name), ' ')) AS name_key FROM stations)
WHERE name_key <> ''
WINDOW namesakes AS (PARTITION BY name_key ORDER BY seq)
QUALIFY entries > 1
