-- Distinct bill ids per listing year.
SELECT DISTINCT listing_year, codProposicao AS bill_id FROM bill_listings
