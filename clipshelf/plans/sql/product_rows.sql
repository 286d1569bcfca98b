SELECT
    offer_id, account, link, keyword, hashtags, search_phrase, title, shop_name, stock, est_commission,
    price, total_rate, seller_rate, default_rate, rating, shop_id, product_id
FROM listed_products
WHERE offer_id IS NOT NULL
