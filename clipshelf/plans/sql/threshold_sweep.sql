SELECT
    min_rate, min_rating_tenths, min_sold,
    count(offer_id) AS offers,
    count(DISTINCT product_link) AS links,
    count(DISTINCT shopid) AS shops
FROM (
    SELECT *, unnest([0, 30, 100]) AS min_sold
    FROM (SELECT *, unnest([40, 45, 48]) AS min_rating_tenths FROM (SELECT unnest([5, 10, 15]) AS min_rate))
)
LEFT JOIN (SELECT * FROM parsed_offers WHERE NOT (unparseable OR low_stock OR isnan(shop_rating)))
    ON total_rate >= min_rate AND shop_rating >= min_rating_tenths / 10 AND historical_sold >= min_sold
GROUP BY ALL
