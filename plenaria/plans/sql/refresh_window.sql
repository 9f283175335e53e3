-- Latest stored day and the listing years through 2023-03-31.
WITH x AS (SELECT max(vote_date) AS latest_date FROM ballots)
SELECT CAST(unnest(range(year(latest_date), 2023 + 1)) AS INT) AS listing_year, latest_date FROM x WHERE latest_date <= DATE '2023-03-31'
