SELECT
    video_row,
    (row_number() OVER (
        PARTITION BY video_row ORDER BY coalesce(est_commission, 'NaN'::DOUBLE) DESC, product_row
    ))::INT AS product_rank,
    account, video_url, product_row, products.link, est_commission
FROM shop_videos JOIN products USING (account, shop_id)
WHERE NOT shop_videos.is_uploaded AND video_url IS NOT NULL
QUALIFY product_rank <= 6
