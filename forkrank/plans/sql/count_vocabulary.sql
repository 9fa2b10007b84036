, counts AS (
  SELECT term, count(*) AS count FROM (SELECT unnest(tokens) AS term FROM content) u GROUP BY term
)
SELECT term, count, CAST(row_number() OVER (ORDER BY count DESC, term) - 1 AS INTEGER) AS term_index
FROM counts QUALIFY row_number() OVER (ORDER BY count DESC, term) <= 10000
