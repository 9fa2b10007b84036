-- Distinct business ids of printed lines that are one JSON object with the
-- single key business_id holding a non-empty string.
WITH lines AS (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS l FROM shell_lines
)
SELECT DISTINCT json_extract_string(l, '$.business_id') AS business_id
FROM lines
WHERE json_valid(l) AND json_type(l) = 'OBJECT' AND len(json_keys(l)) = 1
  AND json_keys(l)[1] = 'business_id' AND json_type(l, '$.business_id') = 'VARCHAR'
  AND json_extract_string(l, '$.business_id') <> ''
