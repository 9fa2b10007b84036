SELECT count(*) AS submitted,
       count(*) FILTER (WHERE user_ix IN (SELECT user_ix FROM rated WHERE split = 'train')
                          AND biz_ix IN (SELECT biz_ix FROM rated WHERE split = 'train')) AS scored,
       count(*) - count(*) FILTER (WHERE user_ix IN (SELECT user_ix FROM rated WHERE split = 'train')
                          AND biz_ix IN (SELECT biz_ix FROM rated WHERE split = 'train')) AS dropped
FROM rated WHERE split = 'validation'
