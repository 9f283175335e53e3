-- Votes relative to the busiest member of the same term.
WITH r AS (
  SELECT * FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
), m AS (
  SELECT term, member_id, count(*) AS tv FROM r GROUP BY term, member_id
)
SELECT term, member_id, CAST(tv AS BIGINT) AS total_votes, tv / max(tv) OVER (PARTITION BY term) AS weight FROM m
