-- Name, party and state of each member's last guided vote in each term.
WITH r AS (
  SELECT *, (vote_date, CAST(split_part(vote_time, ':', 1) AS INT) * 60 + CAST(split_part(vote_time, ':', 2) AS INT), roll_call_id) AS o
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
)
SELECT term, member_id, arg_max_null(member_name, (o, (member_name IS NOT NULL, coalesce(member_name, '')), (party IS NOT NULL, coalesce(party, '')), (state IS NOT NULL, coalesce(state, '')))) AS member_name, arg_max_null(party, (o, (member_name IS NOT NULL, coalesce(member_name, '')), (party IS NOT NULL, coalesce(party, '')), (state IS NOT NULL, coalesce(state, '')))) AS party, arg_max_null(state, (o, (member_name IS NOT NULL, coalesce(member_name, '')), (party IS NOT NULL, coalesce(party, '')), (state IS NOT NULL, coalesce(state, '')))) AS state
FROM r GROUP BY term, member_id
