-- The 80/20 hash split of distinct review ids.
SELECT review_id,
       CASE WHEN ('0x' || substr(md5('42:' || review_id), 1, 8))::BIGINT % 10000 < 8000
            THEN 'train' ELSE 'validation' END AS split
FROM (SELECT DISTINCT review_id FROM reviews) r
