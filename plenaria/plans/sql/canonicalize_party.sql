-- Current name of every party value, one alias hop.
WITH p AS (
  SELECT party FROM ballots WHERE party IS NOT NULL
  UNION
  SELECT party FROM manual_ballots WHERE party IS NOT NULL
)
SELECT p.party, coalesce(a.canonical, p.party) AS canonical
FROM p LEFT JOIN party_aliases a ON a.alias = p.party
