SELECT count(*) AS submitted, count(m.prediction) AS scored,
       sqrt(avg(power(v.stars - m.prediction, 2))) AS rmse
FROM rated v
LEFT JOIN (SELECT biz_ix, avg(stars) AS prediction FROM rated WHERE split = 'train' GROUP BY biz_ix) m USING (biz_ix)
WHERE v.split = 'validation'
