-- Per n-gram order, terms ranked by the number of distinct (text, stars)
-- pairs containing them, then by term; at most 262,144 per order.
WITH c AS (
  SELECT lower(regexp_replace(coalesce(text, ''), '[\x{21}-\x{40}\x{5B}\x{5D}-\x{60}\x{7B}-\x{7E}\r\t\n]', '', 'g')) AS low
  FROM (SELECT DISTINCT text, stars FROM reviews) d
), t AS (
  SELECT CASE WHEN low = '' THEN ['']
              WHEN regexp_replace(low, '[ \t\n\r\x0B\f]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(low, '[ \t\n\r\x0B\f]+$', ''), '[ \t\n\r\x0B\f]') END AS toks
  FROM c
), g AS (
  SELECT 1 AS n, unnest(list_distinct(toks)) AS term FROM t
  UNION ALL
  SELECT 2 AS n, unnest(list_distinct(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]))) AS term FROM t
), f AS (
  SELECT n, term, count(*) AS doc_freq FROM g GROUP BY n, term
)
SELECT n, term, doc_freq, CAST(row_number() OVER (PARTITION BY n ORDER BY doc_freq DESC, term) - 1 AS INTEGER) AS term_index
FROM f QUALIFY row_number() OVER (PARTITION BY n ORDER BY doc_freq DESC, term) <= 262144
