, seeded AS (
  SELECT seed, user_id, business_id,
         ('0x' || substr(md5(seed || ':' || review_id), 1, 8))::BIGINT % 10000 < 8000 AS train
  FROM (SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id FROM reviews GROUP BY review_id) r,
       (SELECT unnest([42, 43, 44, 45, 46]) AS seed) s
  WHERE business_id IN (SELECT business_id FROM allow)
), by_user AS (
  SELECT seed, count(*) AS owners, count(*) FILTER (WHERE NOT seen) AS unseen
  FROM (SELECT seed, user_id, bool_or(train) AS seen, bool_or(NOT train) AS asked FROM seeded
        WHERE user_id IS NOT NULL GROUP BY ALL) u WHERE asked GROUP BY seed
), by_business AS (
  SELECT seed, count(*) AS owners, count(*) FILTER (WHERE NOT seen) AS unseen
  FROM (SELECT seed, business_id, bool_or(train) AS seen, bool_or(NOT train) AS asked FROM seeded GROUP BY ALL) b
  WHERE asked GROUP BY seed
)
SELECT u.seed, u.owners AS validation_users, u.unseen AS unseen_users, u.unseen / u.owners AS unseen_user_share,
       b.owners AS validation_businesses, b.unseen AS unseen_businesses, b.unseen / b.owners AS unseen_business_share
FROM by_user u JOIN by_business b USING (seed)
