-- Positive label for distinct reviews with more than three stars.
SELECT review_id, any_value(stars) AS stars,
       CAST(CASE WHEN any_value(stars) > 3 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM reviews GROUP BY review_id
