SELECT
    attempts.attempt_id, attempts.account,
    count(*) FILTER (error = 0 AND is_like) AS marked,
    count(*) FILTER (error = 0 AND NOT is_like) AS unmarked,
    count(action_id) FILTER (error IS DISTINCT FROM 0) AS failed
FROM attempts
LEFT JOIN calls
    ON calls.account = attempts.account AND calls.video_url = attempts.video_url
    AND acted_at BETWEEN started_at AND started_at + INTERVAL 30 MINUTES
GROUP BY attempts.attempt_id, attempts.account
