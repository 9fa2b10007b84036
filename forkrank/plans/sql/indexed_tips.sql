-- Tips of allow-listed businesses with user and business indices.
WITH lines AS (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS l FROM shell_lines
), allow AS (
  SELECT DISTINCT json_extract_string(l, '$.business_id') AS business_id FROM lines
  WHERE json_valid(l) AND json_type(l) = 'OBJECT' AND len(json_keys(l)) = 1
    AND json_keys(l)[1] = 'business_id' AND json_type(l, '$.business_id') = 'VARCHAR'
    AND json_extract_string(l, '$.business_id') <> ''
), users AS (
  SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_ix
  FROM (SELECT user_id FROM reviews UNION SELECT user_id FROM tips) u WHERE user_id IS NOT NULL
), items AS (
  SELECT business_id, CAST(row_number() OVER (ORDER BY business_id) - 1 AS INTEGER) AS biz_ix
  FROM (SELECT business_id FROM reviews UNION SELECT business_id FROM tips) b WHERE business_id IS NOT NULL
)
SELECT t.user_id, t.business_id, t.date, t.text, t.compliment_count, users.user_ix, items.biz_ix
FROM tips t
JOIN items ON items.business_id = t.business_id
LEFT JOIN users ON users.user_id = t.user_id
WHERE t.business_id IN (SELECT business_id FROM allow)
