-- Pooled support per term and over all terms.
WITH r AS (
  SELECT *, coalesce(vote = guidance, false) AS is_pro
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
), g AS (
  SELECT term, count_if(is_pro) AS pv, count(*) AS tv FROM r GROUP BY term
  UNION ALL
  SELECT 'historico', count_if(is_pro), count(*) FROM r
)
SELECT term, CAST(printf('%.2f', pv / tv) AS DOUBLE) AS pro_pct, CAST(pv AS BIGINT) AS pro_votes, CAST(tv AS BIGINT) AS total_votes
FROM g
