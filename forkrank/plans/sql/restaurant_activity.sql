SELECT f.business_id, coalesce(r.reviews, 0) AS reviews, r.mean_stars, coalesce(t.tips, 0) AS tips,
       TRY_CAST(r.first_date AS DATE) AS first_day, TRY_CAST(r.last_date AS DATE) AS last_day
FROM flags f
LEFT JOIN (
  SELECT business_id, count(*) AS reviews, avg(stars) AS mean_stars, min(date) AS first_date, max(date) AS last_date
  FROM (SELECT review_id, any_value(business_id) AS business_id, any_value(stars) AS stars, any_value(date) AS date
        FROM reviews GROUP BY review_id) u
  GROUP BY business_id
) r USING (business_id)
LEFT JOIN (SELECT business_id, count(*) AS tips FROM tips GROUP BY business_id) t USING (business_id)
WHERE f.by_category OR f.by_attribute
