-- Support histogram of each featured party in each term.
WITH r AS (
  SELECT *, coalesce(vote = guidance, false) AS is_pro
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
), m AS (
  SELECT term, party, member_id, CAST(round(CAST(printf('%.2f', count_if(is_pro) / count(*)) AS DOUBLE) * 100) AS INT) AS h
  FROM r GROUP BY term, party, member_id
), spine AS (
  SELECT DISTINCT f.term, f.party, CAST(g.h AS INT) AS hundredths FROM featured_parties f, range(0, 101) g(h)
)
SELECT s.term, s.party, s.hundredths, CAST(count(m.member_id) AS BIGINT) AS members
FROM spine s LEFT JOIN m ON m.term = s.term AND m.party = s.party AND m.h = s.hundredths
GROUP BY s.term, s.party, s.hundredths
