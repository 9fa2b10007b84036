-- One row per (business, user, text) of reviews and tips with its largest date.
WITH feedback AS (
  SELECT business_id, user_id, date, text FROM (
    SELECT review_id, any_value(business_id) AS business_id, any_value(user_id) AS user_id,
           any_value(date) AS date, any_value(text) AS text
    FROM reviews GROUP BY review_id) r
  UNION ALL
  SELECT business_id, user_id, date, text FROM tips
)
SELECT business_id, user_id, text, max(date) AS date FROM feedback GROUP BY business_id, user_id, text
