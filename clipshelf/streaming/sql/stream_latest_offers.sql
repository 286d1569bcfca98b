SELECT
    item_id, offer_id, raw_price, seller_rate, stock,
    min(fetched_at) OVER (PARTITION BY item_id) AS first_seen,
    fetched_at AS last_seen
FROM parsed_offers
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC, offer_id DESC) = 1
