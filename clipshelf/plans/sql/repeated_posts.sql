SELECT
    media_id,
    count(*) AS uploads,
    count(DISTINCT account) AS accounts,
    count(DISTINCT video_url) AS urls,
    first(account ORDER BY started_at, attempt_id) AS first_account,
    min(started_at) AS first_at,
    max(started_at) AS last_at
FROM attempts JOIN url_parts ON url = video_url
WHERE status = 'uploaded' AND media_id IS NOT NULL
GROUP BY media_id
HAVING count(*) >= 2
