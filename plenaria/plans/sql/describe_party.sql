-- Long name of every canonical party, one space when it has none.
WITH p AS (
  SELECT party FROM ballots WHERE party IS NOT NULL
  UNION
  SELECT party FROM manual_ballots WHERE party IS NOT NULL
), c AS (
  SELECT DISTINCT coalesce(a.canonical, p.party) AS party FROM p LEFT JOIN party_aliases a ON a.alias = p.party
)
SELECT c.party, coalesce(d.description, ' ') AS description
FROM c LEFT JOIN party_descriptions d ON d.party = c.party
