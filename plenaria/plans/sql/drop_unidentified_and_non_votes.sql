-- Ballots with a member id, absent and chair codes removed; repeats kept.
SELECT member_id, member_name, state, party, party_description, vote, guidance, vote_date, vote_time,
       term, roll_call_id, bill_type, bill_number, bill_year
FROM ballots
WHERE member_id IS NOT NULL AND member_id <> '' AND (vote IS NULL OR vote NOT IN ('-', 'Art. 17'))
