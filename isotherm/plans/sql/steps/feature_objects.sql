-- The feature records that are JSON objects. DuckDB alone would accept trailing commas and NaN.
SELECT *
FROM feature_messages
WHERE json_valid(record_value) AND regexp_matches(record_value, '^\s*\{')
  AND NOT regexp_matches(regexp_replace(record_value, '"(\\.|[^"\\])*"', '""', 'g'),
                         ',\s*[}\]]|NaN|Inf')
