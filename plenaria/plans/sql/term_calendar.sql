-- Bins of 1, 3 and 12 months of every term.
WITH t AS (
  SELECT term, start_date AS s, end_date AS e,
         CASE WHEN day(start_date) = 1 THEN start_date ELSE CAST(date_trunc('month', start_date) + INTERVAL 1 MONTH AS DATE) END AS a,
         m
  FROM gov_terms, (SELECT unnest([1, 3, 12]) AS m)
), cal AS (
  SELECT m AS months, term, CAST(s AS TIMESTAMP) AS bin_start,
         least(CAST(a AS TIMESTAMP), CAST(e AS TIMESTAMP) + INTERVAL 1 DAY) - INTERVAL 1 SECOND AS bin_end
  FROM t WHERE s < a
  UNION ALL
  SELECT m, term, CAST(a + to_months(CAST(i * m AS INT)) AS TIMESTAMP),
         least(CAST(a + to_months(CAST((i + 1) * m AS INT)) AS TIMESTAMP), CAST(e AS TIMESTAMP) + INTERVAL 1 DAY) - INTERVAL 1 SECOND
  FROM (SELECT *, unnest(range(0, 1 + ((year(e) * 12 + month(e)) - (year(a) * 12 + month(a))) // m)) AS i FROM t WHERE a <= e)
)
SELECT months, term, bin_start, bin_end FROM cal
