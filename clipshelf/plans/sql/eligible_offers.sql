SELECT offer_id, account, keyword, item_id, product_link, total_rate, raw_price
FROM parsed_offers
WHERE eligible
