SELECT attempt_id, account, video_url, video_row, line_no, is_uploaded AS was_uploaded
FROM attempts
LEFT JOIN (
    SELECT *, 1 + row_number() OVER (PARTITION BY account ORDER BY video_row) AS line_no
    FROM videos
    QUALIFY video_row = min(video_row) OVER (PARTITION BY account, video_url)
) USING (account, video_url)
WHERE status = 'uploaded'
