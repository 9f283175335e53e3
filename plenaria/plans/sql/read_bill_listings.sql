-- Listings of 2020 through 2022.
SELECT listing_year, codProposicao AS bill_id, dataVotacao AS vote_date_text FROM bill_listings WHERE listing_year BETWEEN 2020 AND 2022
