SELECT
    item_id, day,
    lag(day) OVER days AS previous_day,
    sold,
    sold - lag(sold) OVER days AS units,
    units / (day - previous_day) AS units_per_day
FROM (
    SELECT item_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS day, historical_sold AS sold
    FROM parsed_offers
    WHERE item_id IS NOT NULL AND historical_sold >= 0
    QUALIFY row_number() OVER (PARTITION BY item_id, day ORDER BY fetched_at DESC, offer_id DESC) = 1
)
WINDOW days AS (PARTITION BY item_id ORDER BY day)
QUALIFY previous_day IS NOT NULL
