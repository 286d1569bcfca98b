WITH uploaded AS (SELECT * FROM attempts WHERE status = 'uploaded')
SELECT
    account, link, product_row, shop_id, est_commission,
    coalesce(carried, 0) AS posts,
    last_posted,
    coalesce(waiting, 0) AS waiting_videos,
    CASE WHEN carried > 0 THEN 'posted' WHEN waiting > 0 THEN 'waiting' ELSE 'no_video' END AS state
FROM (
    SELECT * FROM products
    WHERE link IS NOT NULL
    QUALIFY product_row = min(product_row) OVER (PARTITION BY account, link)
)
LEFT JOIN (
    SELECT uploaded.account, link, count(DISTINCT attempt_id) AS carried, max(started_at) AS last_posted
    FROM uploaded JOIN calls USING (attempt_id)
    WHERE is_like AND error = 0
    GROUP BY ALL
) USING (account, link)
LEFT JOIN (
    SELECT account, shop_id, count(*) AS waiting
    FROM shop_videos ANTI JOIN uploaded USING (account, video_url)
    WHERE NOT is_uploaded AND video_url IS NOT NULL
    GROUP BY ALL
) USING (account, shop_id)
