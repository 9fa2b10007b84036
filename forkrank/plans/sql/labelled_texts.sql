-- Distinct (text, stars) pairs compared before cleaning.
SELECT DISTINCT text, stars FROM reviews
