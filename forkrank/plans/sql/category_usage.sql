SELECT category, count(DISTINCT business_id) AS businesses FROM (
  SELECT business_id, unnest(json_extract_string(doc, '$.categories[*]')) AS category
  FROM flags WHERE json_type(doc, '$.categories') = 'ARRAY'
) c WHERE category IS NOT NULL
GROUP BY category
