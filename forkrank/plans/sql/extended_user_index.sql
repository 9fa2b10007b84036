-- Users of feedback before 2016 numbered in id order, then users first seen later appended in id order.
WITH feedback AS (SELECT user_id, date FROM reviews UNION ALL SELECT user_id, date FROM tips),
old AS (
  SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_ix
  FROM (SELECT DISTINCT user_id FROM feedback WHERE date < '2016-01-01' AND user_id IS NOT NULL) o
), fresh AS (
  SELECT DISTINCT user_id FROM feedback WHERE date >= '2016-01-01' AND user_id IS NOT NULL
    AND user_id NOT IN (SELECT user_id FROM old)
)
SELECT user_id, user_ix FROM old
UNION ALL
SELECT user_id, CAST((SELECT count(*) FROM old) + row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) FROM fresh
