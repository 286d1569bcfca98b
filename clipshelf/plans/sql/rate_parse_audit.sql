SELECT
    offer_id, seller_commission_rate, default_commission_rate,
    total_rate AS parsed_total,
    (written[1] + written[2])::VARCHAR::DOUBLE AS written_total,
    total_rate >= 10 AND written[1] + written[2] < 10 AS wrongly_passes
FROM (
    SELECT *, [
        replace(regexp_extract(rate, '[0-9]+([.,][0-9]+)?'), ',', '.')::DECIMAL(37, 18)
        FOR rate IN [seller_commission_rate, default_commission_rate]
    ] AS written
    FROM parsed_offers
    WHERE total_rate IS NOT NULL
)
WHERE written[1] <> seller_rate OR written[2] <> default_rate
