-- Users numbered by distinct reviews written, most active first, ties by id.
WITH counts AS (
  SELECT user_id, count(DISTINCT review_id) AS reviews FROM reviews GROUP BY user_id
)
SELECT user_id, reviews,
       CAST(row_number() OVER (ORDER BY reviews DESC, user_id) - 1 AS INTEGER) AS user_ix
FROM counts
