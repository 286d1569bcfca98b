SELECT
    account, media_id, video_row, video_url, search_phrase, link,
    bool_or(is_uploaded) OVER same_video AS is_uploaded,
    count(*) OVER same_video AS merged_rows
FROM shop_videos
WHERE media_id IS NOT NULL
WINDOW same_video AS (PARTITION BY account, media_id)
QUALIFY video_row = min(video_row) OVER same_video
