SELECT
    account, device_path,
    CASE WHEN status = 'cancelled' AND NOT was_refused
        THEN if(uploads > 0, 'lost', 'removed') ELSE if(uploads > 0, 'draft', 'leftover') END AS state,
    pushes, uploads, attempt_id AS last_attempt_id, file_bytes
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY account, device_path) AS pushes,
        count(*) FILTER (status = 'uploaded') OVER (PARTITION BY account, device_path) AS uploads
    FROM (
        SELECT *, string_split(media_id, '.')[-1] || '/' || media_id || '.mp4' AS device_path
        FROM judged_attempts JOIN url_parts ON url = video_url
        WHERE status IS DISTINCT FROM 'no_media' AND media_id IS NOT NULL
    )
)
QUALIFY row_number() OVER (PARTITION BY account, device_path ORDER BY started_at DESC, attempt_id DESC) = 1
