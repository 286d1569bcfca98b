SELECT
    product_row, account,
    nullif(link, '') AS link,
    nullif(keyword, '') AS keyword,
    nullif(hashtags, '') AS hashtags,
    nullif(search_phrase, '') AS search_phrase,
    nullif(title, '') AS title,
    nullif(shop_name, '') AS shop_name,
    stock, est_commission, price, total_rate, seller_rate, default_rate, rating, shop_id, product_id,
    is_uploaded
FROM products
