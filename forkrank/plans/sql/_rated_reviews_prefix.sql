-- Shared prefix: rated reviews of allow-listed businesses with their split.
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
), rated AS (
  SELECT r.review_id, users.user_ix, items.biz_ix, r.stars,
         CASE WHEN ('0x' || substr(md5('42:' || r.review_id), 1, 8))::BIGINT % 10000 < 8000 THEN 'train' ELSE 'validation' END AS split
  FROM (SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id, any_value(stars) AS stars
        FROM reviews GROUP BY review_id) r
  JOIN items ON items.business_id = r.business_id
  JOIN users ON users.user_id = r.user_id
  WHERE r.business_id IN (SELECT business_id FROM allow)
)
