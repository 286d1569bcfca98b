-- Each parsed offer once.
SELECT * FROM listings WHERE offer_id IS NOT NULL
