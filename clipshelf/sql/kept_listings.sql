-- The products that collect runs keep from raw pages, numbered in order of arrival.
SELECT *, row_number() OVER (ORDER BY run_id, keyword_pos, page_no, list_pos) AS arrival
FROM listed_products
WHERE offer_id IS NULL
QUALIFY headed IS NOT TRUE
    OR row_number() OVER (PARTITION BY run_id, keyword_pos ORDER BY page_no, list_pos) = 1
