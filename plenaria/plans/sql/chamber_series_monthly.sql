-- Monthly support of the whole chamber, trimmed and gap-filled.
WITH r AS (
  SELECT *, coalesce(vote = guidance, false) AS is_pro,
         (vote_date, CAST(split_part(vote_time, ':', 1) AS INT) * 60 + CAST(split_part(vote_time, ':', 2) AS INT), roll_call_id) AS o
  FROM (SELECT DISTINCT * FROM ballots)
  WHERE term IS NOT NULL AND guidance IS DISTINCT FROM 'Liberado'
), t AS (
  SELECT term, start_date AS s, end_date AS e,
         CASE WHEN day(start_date) = 1 THEN start_date ELSE CAST(date_trunc('month', start_date) + INTERVAL 1 MONTH AS DATE) END AS a,
         1 AS m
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
), g AS (
  SELECT party, term, bin_start, count(*) AS tv, count_if(is_pro) AS pv, count(DISTINCT roll_call_id) AS rc
  FROM (SELECT * REPLACE ('todos' AS party) FROM b)
  GROUP BY party, term, bin_start
), sp AS (
  SELECT e.*, cal.bin_start, cal.bin_end FROM (SELECT DISTINCT party, term FROM g) e JOIN cal USING (term)
), f AS (
  SELECT sp.party, sp.term, sp.bin_start, sp.bin_end,
         coalesce(g.tv, 0) AS tv, coalesce(g.pv, 0) AS pv, coalesce(g.rc, 0) AS rc,
         CASE WHEN g.tv > 0 THEN CAST(printf('%.2f', g.pv / g.tv) AS DOUBLE) END AS pro_pct
  FROM sp LEFT JOIN g ON sp.party = g.party AND sp.term = g.term AND sp.bin_start = g.bin_start
), edges AS (
  SELECT *, min(CASE WHEN tv > 0 THEN bin_start END) OVER (PARTITION BY party, term) AS lo,
            max(CASE WHEN tv > 0 THEN bin_start END) OVER (PARTITION BY party, term) AS hi
  FROM f
), out AS (
  SELECT *, CASE WHEN tv = 0 THEN last_value(pro_pct IGNORE NULLS) OVER w ELSE pro_pct END AS pro_f
  FROM edges WHERE bin_start BETWEEN lo AND hi
  WINDOW w AS (PARTITION BY party, term ORDER BY bin_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT party, term, bin_start, bin_end, pro_f AS pro_pct, round(1 - pro_f, 2) AS anti_pct,
       CAST(pv AS BIGINT) AS pro_votes, CAST(tv - pv AS BIGINT) AS anti_votes, CAST(tv AS BIGINT) AS total_votes, CAST(rc AS BIGINT) AS roll_calls
FROM out
