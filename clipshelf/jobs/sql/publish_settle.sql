SELECT
    video_row, account, video_url,
    if(is_flagged, true, is_uploaded) AS is_uploaded,
    is_flagged AND is_uploaded IS NOT TRUE AS changed
FROM (
    SELECT *, video_row IN (
        SELECT min(video_row)
        FROM videos JOIN publish_attempts USING (account, video_url)
        WHERE status = 'uploaded'
        GROUP BY account, video_url
    ) AS is_flagged
    FROM videos
)
