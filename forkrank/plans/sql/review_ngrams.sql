-- Word n-grams of orders one and two of each review's tokens.
WITH c AS (
  SELECT review_id,
         lower(regexp_replace(coalesce(any_value(text), ''), '[\x{21}-\x{40}\x{5B}\x{5D}-\x{60}\x{7B}-\x{7E}\r\t\n]', '', 'g')) AS low
  FROM reviews GROUP BY review_id
), t AS (
  SELECT review_id,
         CASE WHEN low = '' THEN ['']
              WHEN regexp_replace(low, '[ \t\n\r\x0B\f]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(low, '[ \t\n\r\x0B\f]+$', ''), '[ \t\n\r\x0B\f]') END AS toks
  FROM c
)
SELECT review_id, 1 AS n, toks AS grams FROM t
UNION ALL
SELECT review_id, 2 AS n, list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]) AS grams FROM t
