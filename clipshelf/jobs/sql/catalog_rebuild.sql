SELECT
    account, link, offer_id, keyword, hashtags, search_phrase, title, shop_name, stock, est_commission,
    price, total_rate, seller_rate, default_rate, rating, shop_id, product_id,
    count(*) OVER (PARTITION BY account, link) AS sightings
FROM listed_products
WHERE offer_id IS NOT NULL
QUALIFY offer_id = min(offer_id) OVER (PARTITION BY account, link)
