SELECT * FROM (
    SELECT
        path,
        CASE
            WHEN length <= 0 THEN 'empty'
            WHEN count(video_row) = 0 THEN 'unreferenced'
            WHEN bool_and(is_done) THEN 'uploaded'
        END AS reason,
        length,
        count(video_row) AS referring_rows
    FROM media_files
    LEFT JOIN (
        SELECT video_row, clip_file, is_uploaded IS TRUE OR EXISTS (
            SELECT 1 FROM publish_attempts
            WHERE account = video.account AND video_url = video.video_url AND status = 'uploaded'
        ) AS is_done
        FROM shop_videos video
    ) ON clip_file = path
    WHERE starts_with(path, 'data/videos/clips/')
    GROUP BY path, length
)
WHERE reason IS NOT NULL
