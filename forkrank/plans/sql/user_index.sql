-- Every user of reviews or tips numbered from 0 in ascending binary order.
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_ix
FROM (SELECT user_id FROM reviews UNION SELECT user_id FROM tips) u
WHERE user_id IS NOT NULL
