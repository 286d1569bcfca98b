SELECT
    coalesce(array_to_string(regexp_extract_all(name, '[\p{L}\p{N}_]+')[1:3], ' '), '') AS lead_words,
    count(*) AS offers,
    count(DISTINCT item_id) AS items,
    count(DISTINCT shopid) AS shops
FROM parsed_offers
GROUP BY lead_words
