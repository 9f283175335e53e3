-- Each term against the all-time support, in whole percent.
WITH r AS (
  SELECT *, coalesce(vote = guidance, false) AS is_pro
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
), t AS (
  SELECT term, CAST(round(CAST(printf('%.2f', count_if(is_pro) / count(*)) AS DOUBLE) * 100) AS INT) AS term_pct FROM r GROUP BY term
), a AS (
  SELECT CAST(round(CAST(printf('%.2f', count_if(is_pro) / count(*)) AS DOUBLE) * 100) AS INT) AS all_pct FROM r
)
SELECT term, term_pct, all_pct,
       CASE WHEN term_pct > all_pct THEN 'above' WHEN term_pct = all_pct THEN 'equal' ELSE 'below' END AS comparison
FROM t, a
