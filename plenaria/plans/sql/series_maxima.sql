-- Largest single-bin pro or anti count of party and member series (1, 3, 12 months) and the monthly chamber series.
WITH r AS (
  SELECT *, coalesce(vote = guidance, false) AS is_pro
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
), t AS (
  SELECT term, start_date AS s, end_date AS e,
         CASE WHEN day(start_date) = 1 THEN start_date ELSE CAST(date_trunc('month', start_date) + INTERVAL 1 MONTH AS DATE) END AS a
  FROM gov_terms
), b AS (
  SELECT r.*, f.m,
         CASE WHEN r.vote_date < t.a THEN -1
              ELSE ((year(r.vote_date) * 12 + month(r.vote_date)) - (year(t.a) * 12 + month(t.a))) // f.m END AS bin
  FROM r JOIN t USING (term), (VALUES (1), (3), (12)) f(m)
  WHERE r.vote_date BETWEEN t.s AND t.e
), peaks AS (
  SELECT 'partidos' AS family, greatest(count_if(is_pro), count_if(NOT is_pro)) AS v FROM b GROUP BY party, term, m, bin
  UNION ALL
  SELECT 'deputados', greatest(count_if(is_pro), count_if(NOT is_pro)) FROM b GROUP BY member_id, term, m, bin
  UNION ALL
  SELECT 'todos', greatest(count_if(is_pro), count_if(NOT is_pro)) FROM b WHERE m = 1 GROUP BY term, bin
)
SELECT family, CAST(max(v) AS BIGINT) AS max_votes FROM peaks GROUP BY family
