SELECT video_row, account, video_url, attempt_id, finished_at AS uploaded_at
FROM videos JOIN attempts USING (account, video_url)
WHERE status = 'uploaded'
QUALIFY row_number() OVER (PARTITION BY account, video_url ORDER BY video_row, attempt_id) = 1
    AND is_uploaded IS NOT TRUE
