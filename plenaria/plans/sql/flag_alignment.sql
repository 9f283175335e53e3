-- Guided votes flagged pro-government when the vote equals the guidance.
SELECT member_id, roll_call_id, vote, guidance, coalesce(vote = guidance, false) AS is_pro
FROM (SELECT DISTINCT * FROM ballots)
WHERE guidance IS DISTINCT FROM 'Liberado'
