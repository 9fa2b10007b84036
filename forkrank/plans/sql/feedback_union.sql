-- Distinct reviews and every tip as one feedback table.
SELECT business_id, user_id, date, text, 'review' AS source FROM (
  SELECT review_id, any_value(business_id) AS business_id, any_value(user_id) AS user_id,
         any_value(date) AS date, any_value(text) AS text FROM reviews GROUP BY review_id) r
UNION ALL
SELECT business_id, user_id, date, text, 'tip' AS source FROM tips
