-- Each publish attempt once, with the moment at which it takes effect and whether marking a product failed.
SELECT
    *, coalesce(finished_at, started_at) AS effective_at,
    EXISTS (
        SELECT 1 FROM favorite_actions WHERE attempt_id = attempt.attempt_id AND is_like AND error IS DISTINCT FROM 0
    ) AS was_refused
FROM attempts attempt
