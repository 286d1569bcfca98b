SELECT
    attempt_id, account,
    count(link) AS products,
    count(offer_id) AS quoted,
    sum(est_commission) AS commission,
    min(fetched_at) AS oldest_quote
FROM (
    SELECT attempt_id, attempts.account, link, offer_id, est_commission, fetched_at
    FROM attempts
    LEFT JOIN (SELECT DISTINCT attempt_id, link FROM calls WHERE is_like AND error = 0) USING (attempt_id)
    LEFT JOIN parsed_offers ON product_link = link AND fetched_at <= started_at AND est_commission IS NOT NULL
    WHERE status = 'uploaded'
    QUALIFY row_number() OVER (PARTITION BY attempt_id, link ORDER BY fetched_at DESC, offer_id DESC) = 1
)
GROUP BY ALL
