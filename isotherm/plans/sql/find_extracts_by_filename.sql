-- uses: extracted
SELECT n.filename, request_id, requests, count(date_unix) AS cells,
       count(DISTINCT variable) AS variables,
       count(DISTINCT (latitude, longitude)) FILTER (date_unix IS NOT NULL) AS points,
       min(date_unix) AS first_unix, max(date_unix) AS last_unix
FROM (
    SELECT filename, max(request_id) AS request_id, count(*) AS requests
    FROM extract_requests WHERE filename <> '' GROUP BY filename
) n
LEFT JOIN extracted USING (request_id)
GROUP BY n.filename, request_id, requests
