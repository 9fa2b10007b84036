-- Kept reviews per learning-curve fraction with their 90/10 split.
SELECT CAST(0.25 AS DOUBLE) AS fraction, review_id,
       CASE WHEN ('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT % 10000 < 9000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT review_id FROM reviews) r
WHERE ('0x' || substr(md5('sample:42:' || review_id), 1, 8))::BIGINT % 10000 < 2500
UNION ALL
SELECT CAST(0.5 AS DOUBLE) AS fraction, review_id,
       CASE WHEN ('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT % 10000 < 9000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT review_id FROM reviews) r
WHERE ('0x' || substr(md5('sample:42:' || review_id), 1, 8))::BIGINT % 10000 < 5000
UNION ALL
SELECT CAST(0.75 AS DOUBLE) AS fraction, review_id,
       CASE WHEN ('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT % 10000 < 9000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT review_id FROM reviews) r
WHERE ('0x' || substr(md5('sample:42:' || review_id), 1, 8))::BIGINT % 10000 < 7500
UNION ALL
SELECT CAST(0.99 AS DOUBLE) AS fraction, review_id,
       CASE WHEN ('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT % 10000 < 9000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT review_id FROM reviews) r
WHERE ('0x' || substr(md5('sample:42:' || review_id), 1, 8))::BIGINT % 10000 < 9900
