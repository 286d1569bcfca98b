SELECT
    account,
    count(video_row) AS videos,
    count(*) FILTER (is_waiting) AS waiting,
    count(*) FILTER (is_waiting AND has_products) AS with_products,
    count(*) FILTER (is_waiting AND has_products AND has_file) AS with_file
FROM (SELECT account FROM collect_runs UNION SELECT account FROM products UNION SELECT account FROM videos)
LEFT JOIN (
    SELECT
        account, video_row,
        NOT is_uploaded AND video_url IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM publish_attempts
            WHERE account = video.account AND video_url = video.video_url AND status = 'uploaded'
        ) AS is_waiting,
        EXISTS (SELECT 1 FROM products WHERE account = video.account AND shop_id = video.shop_id)
            AS has_products,
        EXISTS (SELECT 1 FROM media_files WHERE path = clip_file AND length > 0) AS has_file
    FROM shop_videos video
) USING (account)
GROUP BY account
