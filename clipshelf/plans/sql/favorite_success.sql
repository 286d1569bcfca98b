SELECT
    attempts.attempt_id, attempts.video_url,
    count(action_id) AS calls,
    count(action_id) = count(*) FILTER (error = 0) AS all_ok,
    min(action_id) FILTER (error IS DISTINCT FROM 0) AS first_failed_action,
    coalesce(string_agg(link, ',' ORDER BY action_id) FILTER (error = 0), '') AS marked_links
FROM attempts LEFT JOIN calls ON calls.attempt_id = attempts.attempt_id AND is_like
GROUP BY attempts.attempt_id, attempts.video_url
