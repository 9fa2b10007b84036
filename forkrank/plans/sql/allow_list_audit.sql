, listed AS (
  SELECT DISTINCT json_extract_string(trim(line), '$.business_id') AS business_id FROM shell_lines
  WHERE json_valid(trim(line)) AND json_type(trim(line)) = 'OBJECT' AND len(json_keys(trim(line))) = 1
    AND json_type(trim(line), '$.business_id') = 'VARCHAR' AND json_extract_string(trim(line), '$.business_id') <> ''
), reviewed AS (
  SELECT business_id, count(DISTINCT review_id) AS reviews FROM reviews GROUP BY business_id
), tipped AS (
  SELECT business_id, count(*) AS tips FROM tips GROUP BY business_id
), seen AS (
  SELECT business_id FROM flags UNION SELECT business_id FROM listed UNION SELECT business_id FROM reviewed UNION SELECT business_id FROM tipped
), found AS (
  SELECT business_id,
         CASE WHEN f.business_id IS NULL THEN 'no_document'
              WHEN (by_category OR by_attribute) AND l.business_id IS NULL THEN 'not_listed'
              WHEN NOT (by_category OR by_attribute) AND l.business_id IS NOT NULL THEN 'not_restaurant' END AS finding,
         coalesce(reviews, 0) AS reviews, coalesce(tips, 0) AS tips
  FROM seen LEFT JOIN flags f USING (business_id) LEFT JOIN listed l USING (business_id)
            LEFT JOIN reviewed USING (business_id) LEFT JOIN tipped USING (business_id)
)
SELECT * FROM found WHERE finding IS NOT NULL AND business_id IS NOT NULL
