SELECT video_row, account, path, round_even(length / 1048576, 0)::BIGINT AS size_mb
FROM shop_videos video
JOIN url_parts ON url = link
JOIN media_files ON path = 'data/videos/' || segments[-2] || '/' || segments[-1] || '/' || video.media_id
