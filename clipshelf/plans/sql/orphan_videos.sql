SELECT
    video_row, account, video_url, link, shop_id,
    CASE WHEN link IS NULL THEN 'no_link' WHEN shop_id IS NULL THEN 'bad_link' ELSE 'no_products' END AS reason
FROM shop_videos ANTI JOIN products USING (account, shop_id)
