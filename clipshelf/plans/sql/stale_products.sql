SELECT
    product_row, product.account, link, offer_id, fetched_at AS seen_at, latest.stock AS stock_now,
    (
        SELECT count(*) FROM videos
        WHERE videos.account = product.account AND videos.link = product.link AND NOT videos.is_uploaded
    ) AS waiting_videos
FROM products product
JOIN (
    SELECT * FROM parsed_offers
    QUALIFY row_number() OVER (PARTITION BY product_link ORDER BY fetched_at DESC, offer_id DESC) = 1
) latest ON product_link = link
WHERE NOT eligible
