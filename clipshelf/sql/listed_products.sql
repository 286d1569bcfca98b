-- The catalog row of every eligible listing.
SELECT
    offer_id, run_id, keyword_pos, page_no, list_pos, headed, listings.account, keyword,
    product_link AS link,
    CASE WHEN hashtags <> ''
        THEN array_to_string(['#' || tag FOR tag IN string_split(replace(hashtags, '-', ''), ',')], ' ')
        ELSE '' END AS hashtags,
    regexp_replace(coalesce(name, ''), '[^A-Za-z0-9 ]', '', 'g') AS title,
    regexp_extract_all(title, '[^ ]+') AS words,
    regexp_extract(coalesce(shop_name, ''), '[^\t-\r\x{85}\p{Z}]+') AS brand,
    if(lower(brand) = lower(coalesce(words[1], '')), '', brand || ' ')
        || coalesce(array_to_string(words[1:7], ' '), '') AS search_phrase,
    shop_name, stock, est_commission, unit_price AS price, total_rate, seller_rate, default_rate,
    shop_rating AS rating, shopid AS shop_id, item_id AS product_id
FROM listings LEFT JOIN collect_runs USING (run_id)
WHERE eligible
