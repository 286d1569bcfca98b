SELECT
    publish_id, publish_runs.account,
    count(DISTINCT video_url) AS videos,
    count(DISTINCT video_url) FILTER (status = 'uploaded') AS uploaded,
    videos - uploaded AS cancelled
FROM publish_runs LEFT JOIN publish_attempts USING (publish_id)
GROUP BY publish_id, publish_runs.account
