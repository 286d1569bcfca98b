SELECT
    account, video_url,
    count(*) AS failures,
    count(*) FILTER (status = 'no_media') AS no_media,
    min(started_at) AS failing_since,
    last(status ORDER BY started_at, attempt_id) AS last_status
FROM (
    SELECT * FROM attempts
    WHERE video_url IS NOT NULL
    QUALIFY count(*) FILTER (status = 'uploaded')
        OVER (PARTITION BY account, video_url ORDER BY started_at DESC, attempt_id DESC) = 0
)
GROUP BY account, video_url
HAVING count(*) >= 2
