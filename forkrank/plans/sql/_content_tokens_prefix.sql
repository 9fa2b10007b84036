-- Shared prefix: content tokens of each distinct review.  Pieces are split at
-- runs of Unicode white space (the characters of the White_Space property),
-- reduced to ASCII letters and digits, lower-cased, and dropped when shorter
-- than three characters or listed in stop_terms; order and repeats stay.
WITH r AS (
  SELECT review_id, any_value(text) AS text, any_value(stars) AS stars FROM reviews GROUP BY review_id
), pieces AS (
  SELECT review_id,
         regexp_split_to_array(coalesce(text, ''), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS p
  FROM r
), numbered AS (
  SELECT review_id, generate_subscripts(p, 1) AS pos, unnest(p) AS piece FROM pieces
), kept AS (
  SELECT review_id, pos, lower(regexp_replace(piece, '[^A-Za-z0-9]', '', 'g')) AS t FROM numbered
), content AS MATERIALIZED (
  SELECT r.review_id, r.stars,
         coalesce(list(k.t ORDER BY k.pos) FILTER (WHERE k.t IS NOT NULL), []::VARCHAR[]) AS tokens
  FROM r LEFT JOIN (SELECT * FROM kept WHERE length(t) >= 3 AND t NOT IN (SELECT term FROM stop_terms)) k
       ON k.review_id = r.review_id
  GROUP BY r.review_id, r.stars
)
