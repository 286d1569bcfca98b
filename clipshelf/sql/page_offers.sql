-- The offers on accepted pages, flat.
SELECT
    run_id, keyword_pos, page_no, list_pos::INT AS list_pos, keyword,
    try_cast(offer ->> 'item_id' AS BIGINT) AS item_id,
    offer ->> 'product_link' AS product_link,
    offer ->> 'seller_commission_rate' AS seller_commission_rate,
    offer ->> 'default_commission_rate' AS default_commission_rate,
    card ->> 'name' AS name,
    try_cast(card ->> 'shopid' AS BIGINT) AS shopid,
    card ->> 'shop_name' AS shop_name,
    card ->> 'price' AS price,
    try_cast(card ->> 'stock' AS BIGINT) AS stock,
    try_cast(card ->> 'shop_rating' AS DOUBLE) AS shop_rating,
    try_cast(card ->> 'historical_sold' AS BIGINT) AS historical_sold,
    CASE WHEN json_type(card, '$.video_info_list') = 'ARRAY'
        THEN json_array_length(card, '$.video_info_list')::INT END AS shop_videos
FROM (
    SELECT *, json_extract(offer, '$.batch_item_for_item_card_full') AS card
    FROM (
        SELECT
            run_id, keyword_pos, page_no, keyword,
            unnest(range(offers)) AS list_pos,
            unnest(json_extract(offer_list, '$[*]')) AS offer
        FROM judged_pages
        WHERE accepted
    )
)
