, named AS (
  SELECT business_id, lower(regexp_replace(coalesce(json_extract_string(doc, '$.city'), ''), '^\s+|\s+$', '', 'g')) AS city, doc
  FROM flags WHERE by_category OR by_attribute
), rated AS (
  SELECT business_id, count(*) AS reviews, sum(stars) AS stars FROM (SELECT DISTINCT ON (review_id) * FROM reviews) GROUP BY business_id
), totals AS (
  SELECT city, business_id, coalesce(reviews, 0) AS reviews, stars FROM named LEFT JOIN rated USING (business_id)
), listed AS (
  SELECT DISTINCT business_id, city, lower(regexp_replace(unnest(json_extract_string(doc, '$.categories[*]')), '^\s+|\s+$', '', 'g')) AS category
  FROM named
)
SELECT 'city_category' AS level, l.city, category, count(*) AS restaurants, sum(reviews)::BIGINT AS reviews, sum(stars) / nullif(sum(reviews), 0) AS mean_stars
FROM listed l JOIN totals USING (business_id) WHERE category <> '' GROUP BY l.city, category
UNION ALL
SELECT 'city', city, NULL, count(*), sum(reviews)::BIGINT, sum(stars) / nullif(sum(reviews), 0) FROM totals GROUP BY city
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(reviews)::BIGINT, sum(stars) / nullif(sum(reviews), 0) FROM totals
