-- Listing years from the first one through 2023, with nothing stored.
SELECT CAST(unnest(range(min(listing_year), 2024)) AS INTEGER) AS listing_year, CAST(NULL AS DATE) AS latest_date FROM bill_listings
