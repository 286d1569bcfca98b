SELECT
    media_id,
    clip_file AS file,
    CASE WHEN length IS NULL THEN 'missing' WHEN length > 0 THEN 'held' ELSE 'empty' END AS state,
    coalesce(length > 0, false) AS is_held,
    CASE WHEN length > 0 THEN round_even(length / 1048576, 0)::BIGINT END AS size_mb,
    arg_min(video_url, video_row) AS video_url,
    count(*) AS waiting_rows
FROM shop_videos LEFT JOIN media_files ON path = clip_file
WHERE NOT is_uploaded AND media_id IS NOT NULL
GROUP BY media_id, clip_file, length
