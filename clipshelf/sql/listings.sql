-- Offers from both sources with their numbers read: parsed ones have an offer_id, raw ones a list_pos.
SELECT
    * EXCLUDE (numbers),
    numbers[1] AS seller_rate,
    numbers[2] AS default_rate,
    numbers[3] AS raw_price,
    seller_rate + default_rate AS total_rate,
    raw_price / 100000::DOUBLE AS unit_price,
    seller_rate * unit_price * 0.01::DOUBLE AS est_commission,
    seller_rate IS NULL OR default_rate IS NULL OR raw_price IS NULL AS unparseable,
    coalesce(total_rate < 10, false) AS low_rate,
    shop_rating IS NULL OR isnan(shop_rating) OR shop_rating < 4.5 AS low_rating,
    historical_sold IS NULL OR historical_sold < 30 AS low_sales,
    raw_price IS NOT NULL AND (stock IS NULL OR stock < if(raw_price < 1000000000, 100, 10)) AS low_stock,
    NOT (unparseable OR low_rate OR low_rating OR low_sales OR low_stock) AS eligible
FROM (
    SELECT *, [
        CASE WHEN length(digits) BETWEEN 1 AND 18 THEN digits::BIGINT END
        FOR digits IN [
            regexp_replace(typed, '[^0-9]', '', 'g')
            FOR typed IN [seller_commission_rate, default_commission_rate, price]
        ]
    ] AS numbers
    FROM (
        SELECT * EXCLUDE (batch_item_for_item_card_full), unnest(batch_item_for_item_card_full)
        FROM (SELECT DISTINCT ON (offer_id) * FROM offers)
        UNION ALL BY NAME
        SELECT page_offers.*, account FROM page_offers JOIN collect_runs USING (run_id)
    )
)
