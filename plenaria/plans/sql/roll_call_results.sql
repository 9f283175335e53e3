-- Votes and the margin of the government's side per roll call.
WITH v AS (
  SELECT DISTINCT member_id, member_name, state, party, party_description, vote, guidance, vote_date, vote_time, term,
         roll_call_id, bill_type, bill_number, bill_year
  FROM ballots WHERE vote IS NULL OR vote NOT IN ('-', 'Art. 17')
), r AS (
  SELECT roll_call_id, bill_type, bill_number, bill_year, vote_date, guidance,
         count(*) FILTER (vote = 'Sim') AS yes_votes, count(*) FILTER (vote = 'Não') AS no_votes,
         count(*) FILTER (vote IS NULL OR vote NOT IN ('Sim', 'Não')) AS other_votes
  FROM v GROUP BY ALL
), m AS (
  SELECT *, CASE guidance WHEN 'Sim' THEN yes_votes - no_votes WHEN 'Não' THEN no_votes - yes_votes END AS margin FROM r
)
SELECT *, CASE WHEN margin > 0 THEN true WHEN margin < 0 THEN false END AS government_won FROM m
