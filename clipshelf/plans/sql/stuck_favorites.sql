SELECT
    account, link, action_id, attempt_id, acted_at AS marked_at,
    (
        SELECT count(*) FROM calls
        WHERE account = mark.account AND link = mark.link AND NOT is_like
            AND (acted_at, action_id) > (mark.acted_at, mark.action_id)
    ) AS failed_unmarks
FROM (
    SELECT * FROM calls
    WHERE error = 0 AND link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account, link ORDER BY acted_at DESC, action_id DESC) = 1
) mark
WHERE is_like
