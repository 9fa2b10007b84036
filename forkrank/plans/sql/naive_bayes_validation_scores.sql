-- Closed-form binarised Naive Bayes (smoothing 1) over 1- and 2-grams of the
-- cleaned, tokenised text, fitted on the training pairs and applied to the
-- validation pairs.
WITH corpus AS (
  SELECT text, stars, CAST(CASE WHEN stars > 3 THEN 1 ELSE 0 END AS INTEGER) AS label,
         CASE WHEN ('0x' || substr(md5('42:' || CAST(stars AS VARCHAR) || ':' || text), 1, 8))::BIGINT % 10000 < 8000
              THEN 'train' ELSE 'validation' END AS split,
         lower(regexp_replace(coalesce(text, ''), '[\x{21}-\x{40}\x{5B}\x{5D}-\x{60}\x{7B}-\x{7E}\r\t\n]', '', 'g')) AS low
  FROM (SELECT DISTINCT text, stars FROM reviews) d
), tokens AS (
  SELECT text, stars, label, split,
         CASE WHEN low = '' THEN ['']
              WHEN regexp_replace(low, '[ \t\n\r\x0B\f]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(low, '[ \t\n\r\x0B\f]+$', ''), '[ \t\n\r\x0B\f]') END AS toks
  FROM corpus
), grams AS (
  SELECT text, stars, label, split,
         unnest(list_distinct(toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]))) AS term
  FROM tokens
), vocab AS (
  SELECT term, count(*) FILTER (WHERE label = 0) AS d0, count(*) FILTER (WHERE label = 1) AS d1
  FROM grams WHERE split = 'train' GROUP BY term
), model AS (
  SELECT term,
         ln((d0 + 1) / ((SELECT sum(d0) FROM vocab) + (SELECT count(*) FROM vocab))) AS l0,
         ln((d1 + 1) / ((SELECT sum(d1) FROM vocab) + (SELECT count(*) FROM vocab))) AS l1
  FROM vocab
), priors AS (
  SELECT ln((count(*) FILTER (WHERE label = 0) + 1.0) / (count(*) + 2.0)) AS p0,
         ln((count(*) FILTER (WHERE label = 1) + 1.0) / (count(*) + 2.0)) AS p1
  FROM corpus WHERE split = 'train'
), sums AS (
  SELECT g.text, g.stars, sum(m.l0) AS s0, sum(m.l1) AS s1
  FROM grams g JOIN model m USING (term) WHERE g.split = 'validation' GROUP BY g.text, g.stars
), raw AS (
  SELECT c.text, c.stars, c.label,
         (SELECT p0 FROM priors) + coalesce(s.s0, 0) AS r0, (SELECT p1 FROM priors) + coalesce(s.s1, 0) AS r1
  FROM corpus c LEFT JOIN sums s ON s.text = c.text AND s.stars = c.stars
  WHERE c.split = 'validation'
)
SELECT text, stars, label, 1.0 / (1.0 + exp(r0 - r1)) AS prob_1,
       CAST(CASE WHEN r1 > r0 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM raw
