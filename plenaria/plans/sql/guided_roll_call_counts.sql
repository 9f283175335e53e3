-- Distinct guided roll calls per term (party NULL) and per term and party.
WITH r AS (
  SELECT * FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
)
SELECT term, party, CAST(count(DISTINCT roll_call_id) AS BIGINT) AS roll_calls FROM r GROUP BY term, party
UNION ALL
SELECT term, NULL AS party, CAST(count(DISTINCT roll_call_id) AS BIGINT) AS roll_calls FROM r GROUP BY term
