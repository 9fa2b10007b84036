-- Review x tip pairs sharing user and business, and the shared keys.
WITH r AS (
  SELECT user_id, business_id, count(*) AS n
  FROM (SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id
        FROM reviews GROUP BY review_id) u
  GROUP BY user_id, business_id
), t AS (
  SELECT user_id, business_id, count(*) AS n FROM tips GROUP BY user_id, business_id
)
SELECT CAST(coalesce(sum(r.n * t.n), 0) AS BIGINT) AS pairs, count(*) AS shared_keys
FROM r JOIN t USING (user_id, business_id)
