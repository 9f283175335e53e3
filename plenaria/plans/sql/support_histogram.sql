-- Members of each term in 101 bins of rounded support.
WITH r AS (
  SELECT *, coalesce(vote = guidance, false) AS is_pro
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
), m AS (
  SELECT term, member_id, CAST(round(CAST(printf('%.2f', count_if(is_pro) / count(*)) AS DOUBLE) * 100) AS INT) AS h
  FROM r GROUP BY term, member_id
), spine AS (
  SELECT DISTINCT term, CAST(g.h AS INT) AS hundredths FROM m, range(0, 101) g(h)
)
SELECT s.term, s.hundredths, CAST(count(m.member_id) AS BIGINT) AS members
FROM spine s LEFT JOIN m ON m.term = s.term AND m.h = s.hundredths
GROUP BY s.term, s.hundredths
