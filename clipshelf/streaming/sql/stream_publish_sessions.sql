SELECT
    account,
    min(started_at) AS session_start,
    max(started_at) AS last_start,
    count(*) AS attempts,
    count(*) FILTER (status = 'uploaded') AS uploaded,
    count(*) FILTER (status IS DISTINCT FROM 'uploaded') AS cancelled
FROM (
    SELECT *, count(*) FILTER (follows_break) OVER (PARTITION BY account ORDER BY started_at) AS burst
    FROM (
        SELECT *, started_at - INTERVAL 30 MINUTES
            > lag(started_at) OVER (PARTITION BY account ORDER BY started_at) AS follows_break
        FROM attempts
    )
)
GROUP BY account, burst
