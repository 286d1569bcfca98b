SELECT
    account, link, offer_id, keyword, hashtags, search_phrase, title, shop_name, stock, est_commission,
    price, total_rate, seller_rate, default_rate, rating, shop_id, product_id
FROM listed_products offer
WHERE offer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM products WHERE account = offer.account AND link IS NOT DISTINCT FROM offer.link)
QUALIFY offer_id = min(offer_id) OVER (PARTITION BY account, link)
