-- Rank of each member inside its histogram bin by votes cast.
WITH r AS (
  SELECT *, coalesce(vote = guidance, false) AS is_pro
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
), m AS (
  SELECT term, member_id, count(*) AS tv,
         CAST(round(CAST(printf('%.2f', count_if(is_pro) / count(*)) AS DOUBLE) * 100) AS INT) AS hundredths
  FROM r GROUP BY term, member_id
)
SELECT term, member_id, hundredths,
       CAST(row_number() OVER (PARTITION BY term, hundredths ORDER BY tv DESC, member_id ASC) AS INT) AS position
FROM m
