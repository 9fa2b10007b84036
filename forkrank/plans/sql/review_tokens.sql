-- Lower-cased tokens of the cleaned text split at single white-space
-- characters, trailing empties removed.
WITH c AS (
  SELECT review_id,
         lower(regexp_replace(coalesce(any_value(text), ''), '[\x{21}-\x{40}\x{5B}\x{5D}-\x{60}\x{7B}-\x{7E}\r\t\n]', '', 'g')) AS low
  FROM reviews GROUP BY review_id
)
SELECT review_id,
       CASE WHEN low = '' THEN ['']
            WHEN regexp_replace(low, '[ \t\n\r\x0B\f]+$', '') = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(low, '[ \t\n\r\x0B\f]+$', ''), '[ \t\n\r\x0B\f]') END AS tokens
FROM c
