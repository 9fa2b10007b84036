-- Distinct cleaned texts per star value over distinct (text, stars) pairs.
SELECT stars, count(DISTINCT regexp_replace(coalesce(text, ''), '[\x{21}-\x{40}\x{5B}\x{5D}-\x{60}\x{7B}-\x{7E}\r\t\n]', '', 'g')) AS texts
FROM (SELECT DISTINCT text, stars FROM reviews) c GROUP BY stars
