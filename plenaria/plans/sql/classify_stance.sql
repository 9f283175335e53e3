-- Ally or opposition by rounded support, with whole-percent figures.
WITH r AS (
  SELECT *, coalesce(vote = guidance, false) AS is_pro
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
), s AS (
  SELECT term, count(DISTINCT roll_call_id) AS sc FROM r GROUP BY term
), m AS (
  SELECT term, member_id, count(*) AS tv, count_if(is_pro) AS pv FROM r GROUP BY term, member_id
), p AS (
  SELECT m.*, CAST(printf('%.2f', pv / tv) AS DOUBLE) AS pro_pct, CAST(printf('%.2f', tv / sc) AS DOUBLE) AS att
  FROM m JOIN s USING (term)
)
SELECT term, member_id,
       CASE WHEN pro_pct >= 0.5 THEN 'ally' ELSE 'opposition' END AS stance,
       CAST(CASE WHEN pro_pct >= 0.5 THEN pv ELSE tv - pv END AS BIGINT) AS side_votes,
       CAST(round(pro_pct * 100) AS INT) AS support_pct,
       CAST(round(att * 100) AS INT) AS attendance_pct
FROM p
