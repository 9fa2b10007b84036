-- Businesses of reviews or tips numbered in ascending order, then kept only
-- when allow-listed (so the indices have gaps).
WITH lines AS (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS l FROM shell_lines
), allow AS (
  SELECT DISTINCT json_extract_string(l, '$.business_id') AS business_id FROM lines
  WHERE json_valid(l) AND json_type(l) = 'OBJECT' AND len(json_keys(l)) = 1
    AND json_keys(l)[1] = 'business_id' AND json_type(l, '$.business_id') = 'VARCHAR'
    AND json_extract_string(l, '$.business_id') <> ''
), indexed AS (
  SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) - 1 AS INTEGER) AS biz_ix
  FROM (SELECT business_id FROM reviews UNION SELECT business_id FROM tips) b
  WHERE business_id IS NOT NULL
)
SELECT business_id, biz_ix FROM indexed WHERE business_id IN (SELECT business_id FROM allow)
