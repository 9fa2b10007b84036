-- Review text with ASCII punctuation, digits, CR, TAB and LF deleted.
SELECT review_id,
       regexp_replace(coalesce(any_value(text), ''), '[\x{21}-\x{40}\x{5B}\x{5D}-\x{60}\x{7B}-\x{7E}\r\t\n]', '', 'g') AS clean_text
FROM reviews GROUP BY review_id
