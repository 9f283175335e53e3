-- Three-month bin of every guided vote inside its term.
WITH r AS (
  SELECT *, coalesce(vote = guidance, false) AS is_pro,
         (vote_date, CAST(split_part(vote_time, ':', 1) AS INT) * 60 + CAST(split_part(vote_time, ':', 2) AS INT), roll_call_id) AS o
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
), t AS (
  SELECT term, start_date AS s, end_date AS e,
         CASE WHEN day(start_date) = 1 THEN start_date ELSE CAST(date_trunc('month', start_date) + INTERVAL 1 MONTH AS DATE) END AS a,
         3 AS m
  FROM gov_terms
), cal AS (
  SELECT term, CAST(s AS TIMESTAMP) AS bin_start,
         least(CAST(a AS TIMESTAMP), CAST(e AS TIMESTAMP) + INTERVAL 1 DAY) - INTERVAL 1 SECOND AS bin_end
  FROM t WHERE s < a
  UNION ALL
  SELECT term, CAST(a + to_months(CAST(i * m AS INT)) AS TIMESTAMP),
         least(CAST(a + to_months(CAST((i + 1) * m AS INT)) AS TIMESTAMP), CAST(e AS TIMESTAMP) + INTERVAL 1 DAY) - INTERVAL 1 SECOND
  FROM (SELECT *, unnest(range(0, 1 + ((year(e) * 12 + month(e)) - (year(a) * 12 + month(a))) // m)) AS i FROM t WHERE a <= e)
), b AS (
  SELECT r.*, CASE WHEN r.vote_date < t.a THEN CAST(t.s AS TIMESTAMP)
              ELSE CAST(t.a + to_months(CAST(((year(r.vote_date) * 12 + month(r.vote_date)) - (year(t.a) * 12 + month(t.a))) // t.m * t.m AS INT)) AS TIMESTAMP) END AS bin_start
  FROM r JOIN t USING (term) WHERE r.vote_date BETWEEN t.s AND t.e
)
SELECT member_id, roll_call_id, term, bin_start FROM b
