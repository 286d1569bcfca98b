SELECT
    item_id, version, raw_price, seller_rate, default_rate,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY item_id ORDER BY version) AS valid_to,
    count(*) AS sightings
FROM (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY item_id ORDER BY fetched_at, offer_id))::INT AS version
    FROM (
        SELECT
            *,
            [raw_price, seller_rate, default_rate] AS terms,
            terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY item_id ORDER BY fetched_at, offer_id) AS starts
        FROM parsed_offers
        WHERE item_id IS NOT NULL
    )
)
GROUP BY item_id, version, raw_price, seller_rate, default_rate
