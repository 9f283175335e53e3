-- Votes of one term, every party.
SELECT member_id, member_name, state, party, party_description, vote, guidance, vote_date, vote_time,
       term, roll_call_id, bill_type, bill_number, bill_year
FROM ballots WHERE term = 'Duna I'
