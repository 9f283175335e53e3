-- How often each member votes as most of their party, per term.
WITH v AS (
  SELECT DISTINCT member_id, member_name, state, party, party_description, vote, guidance, vote_date, vote_time, term,
         roll_call_id, bill_type, bill_number, bill_year
  FROM ballots
  WHERE (vote IS NULL OR vote NOT IN ('-', 'Art. 17')) AND term IS NOT NULL AND party IS DISTINCT FROM 'Sem Partido'
), c AS (
  SELECT *, count(*) OVER (PARTITION BY roll_call_id, bill_type, bill_number, bill_year, party, vote) AS same FROM v
), t AS (
  SELECT *, max(same) OVER w AS top FROM c WINDOW w AS (PARTITION BY roll_call_id, bill_type, bill_number, bill_year, party)
), l AS (
  SELECT *, count(*) FILTER (same = top) OVER w AS at_top FROM t
  WINDOW w AS (PARTITION BY roll_call_id, bill_type, bill_number, bill_year, party)
)
-- One value leads when all votes at the top together are as many as that value has.
SELECT term, member_id, count(*) AS counted_votes, CAST(sum(CASE WHEN same = top THEN 1 ELSE 0 END) AS BIGINT) AS line_votes,
       sum(CASE WHEN same = top THEN 1 ELSE 0 END) / count(*) AS loyalty
FROM l WHERE at_top = top GROUP BY term, member_id
