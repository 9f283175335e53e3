-- Member-terms whose guided votes carry more than one party.
WITH r AS (
  SELECT *, (vote_date, CAST(split_part(vote_time, ':', 1) AS INT) * 60 + CAST(split_part(vote_time, ':', 2) AS INT), roll_call_id) AS o
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
), l AS (
  SELECT *, lag(party) OVER (PARTITION BY term, member_id ORDER BY o, party NULLS FIRST) AS prev FROM r
), f AS (
  SELECT term, member_id, party, min(o) AS fo FROM r GROUP BY term, member_id, party
), lists AS (
  SELECT term, member_id, list(party ORDER BY fo, party NULLS FIRST) AS parties FROM f GROUP BY term, member_id
), s AS (
  SELECT term, member_id, arg_min_null(party, (o, (party IS NOT NULL, coalesce(party, '')))) AS first_party, arg_max_null(party, (o, (party IS NOT NULL, coalesce(party, '')))) AS last_party,
         CAST(count_if(prev IS NOT NULL AND prev IS DISTINCT FROM party) AS BIGINT) AS switches,
         count(DISTINCT party) AS n
  FROM l GROUP BY term, member_id
)
SELECT term, member_id, parties, first_party, last_party, switches FROM s JOIN lists USING (term, member_id) WHERE n > 1
