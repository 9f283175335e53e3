-- Party scorecards of each term's featured parties.
WITH r AS (
  SELECT *, coalesce(vote = guidance, false) AS is_pro
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
)
SELECT term, party, member_id, CAST(printf('%.2f', count_if(is_pro) / count(*)) AS DOUBLE) AS pro_pct,
       CAST(count(*) AS BIGINT) AS total_votes
FROM r WHERE (term, party) IN (SELECT (term, party) FROM featured_parties)
GROUP BY term, party, member_id
