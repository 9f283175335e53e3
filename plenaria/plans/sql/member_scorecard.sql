-- Support, counts and attendance of every member in every term.
WITH r AS (
  SELECT *, coalesce(vote = guidance, false) AS is_pro,
         (vote_date, CAST(split_part(vote_time, ':', 1) AS INT) * 60 + CAST(split_part(vote_time, ':', 2) AS INT), roll_call_id) AS o
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
), s AS (
  SELECT term, count(DISTINCT roll_call_id) AS scope_roll_calls FROM r GROUP BY term
), m AS (
  SELECT term, member_id, count(*) AS tv, count_if(is_pro) AS pv, count(DISTINCT roll_call_id) AS rc,
         arg_max_null(member_name, (o, (member_name IS NOT NULL, coalesce(member_name, '')), (party IS NOT NULL, coalesce(party, '')), (state IS NOT NULL, coalesce(state, '')))) AS member_name, arg_max_null(party, (o, (member_name IS NOT NULL, coalesce(member_name, '')), (party IS NOT NULL, coalesce(party, '')), (state IS NOT NULL, coalesce(state, '')))) AS party, arg_max_null(state, (o, (member_name IS NOT NULL, coalesce(member_name, '')), (party IS NOT NULL, coalesce(party, '')), (state IS NOT NULL, coalesce(state, '')))) AS state
  FROM r GROUP BY term, member_id
)
SELECT m.term, member_id, member_name, party, state,
       CAST(printf('%.2f', pv / tv) AS DOUBLE) AS pro_pct,
       round(1 - CAST(printf('%.2f', pv / tv) AS DOUBLE), 2) AS anti_pct,
       CAST(pv AS BIGINT) AS pro_votes, CAST(tv - pv AS BIGINT) AS anti_votes, CAST(tv AS BIGINT) AS total_votes,
       CAST(rc AS BIGINT) AS roll_calls, CAST(scope_roll_calls AS BIGINT) AS scope_roll_calls,
       CAST(printf('%.2f', tv / scope_roll_calls) AS DOUBLE) AS attendance
FROM m JOIN s USING (term)
