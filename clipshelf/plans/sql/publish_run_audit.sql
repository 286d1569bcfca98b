WITH posts AS (
    SELECT * FROM judged_attempts WHERE status = 'uploaded'
), listed AS (
    SELECT account, is_uploaded, if(
        video_row = min(video_row) OVER (PARTITION BY account, video_url),
        (SELECT min(effective_at) FROM posts WHERE account = video.account AND video_url = video.video_url),
        NULL
    ) AS flagged_at
    FROM videos video
), backlogs AS (
    SELECT publish_id, account, coalesce(video_count, 1) AS asked, (
        SELECT count(*) FROM listed
        WHERE account = run.account AND NOT is_uploaded AND (flagged_at < run.started_at) IS NOT TRUE
    ) AS waiting
    FROM publish_runs run
), repeats AS (
    SELECT attempt_id, true AS is_repost FROM posts post
    WHERE EXISTS (SELECT 1 FROM videos WHERE account = post.account AND video_url = post.video_url AND is_uploaded)
       OR EXISTS (
            SELECT 1 FROM posts
            WHERE account = post.account AND video_url = post.video_url
              AND attempt_id != post.attempt_id AND effective_at < post.started_at
        )
)
SELECT
    publish_id, backlogs.account, asked, waiting,
    CASE WHEN asked < 1 THEN 'none' WHEN asked > waiting THEN 'whole_list' ELSE 'draw' END AS mode,
    count(attempt_id) AS attempts,
    count(attempt_id) FILTER (status = 'uploaded') AS uploaded,
    count(attempt_id) FILTER (status = 'no_media') AS no_media,
    count(attempt_id) FILTER (status IS NULL) AS stopped,
    count(attempt_id) FILTER (status NOT IN ('uploaded', 'no_media') AND was_refused) AS refused,
    count(attempt_id) FILTER (status NOT IN ('uploaded', 'no_media') AND NOT was_refused) AS failed,
    count(is_repost) AS reposts
FROM backlogs LEFT JOIN judged_attempts USING (publish_id) LEFT JOIN repeats USING (attempt_id)
GROUP BY ALL
