SELECT offer_id, run_id, keyword, product_link, row_number() OVER so_far - 1 AS skipped
FROM parsed_offers
WINDOW so_far AS (PARTITION BY run_id, keyword ORDER BY offer_id)
QUALIFY eligible AND count(*) FILTER (eligible) OVER so_far = 1
