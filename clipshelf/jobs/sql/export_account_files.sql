WITH contents AS (
    SELECT 'products' AS list_name, account, product_row AS row_id, [
        keyword, hashtags, search_phrase, link, title, shop_name, stock::VARCHAR,
        if(isnan(est_commission), NULL, est_commission::VARCHAR), if(isnan(price), NULL, price::VARCHAR),
        total_rate::VARCHAR, seller_rate::VARCHAR, default_rate::VARCHAR, if(isnan(rating), NULL, rating::VARCHAR),
        shop_id::VARCHAR, product_id::VARCHAR, ['False', 'True'][is_uploaded::INT + 1]
    ] AS fields
    FROM products
    UNION ALL
    SELECT 'videos', account, video_row, [video_url, search_phrase, link, ['False', 'True'][is_uploaded::INT + 1]]
    FROM videos
    UNION ALL
    SELECT DISTINCT 'products', account, NULL, [
        'keyword', 'hashtags', 'search_phrase', 'link', 'title', 'shop_name', 'stock', 'est_commission', 'price',
        'total_rate', 'seller_rate', 'default_rate', 'rating', 'shop_id', 'product_id', 'is_uploaded'
    ]
    FROM products
    UNION ALL
    SELECT DISTINCT 'videos', account, NULL, ['video_url', 'search_phrase', 'link', 'is_uploaded'] FROM videos
)
SELECT
    list_name, account,
    row_number() OVER (PARTITION BY list_name, account ORDER BY row_id NULLS FIRST) AS line_no,
    array_to_string([
        if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
        FOR field IN fields
    ], ',') AS record
FROM contents
