SELECT count(*) AS total, count(*) FILTER (WHERE by_category) AS by_category,
       count(*) FILTER (WHERE by_attribute) AS by_attribute,
       count(*) FILTER (WHERE by_category OR by_attribute) AS restaurants
FROM flags
