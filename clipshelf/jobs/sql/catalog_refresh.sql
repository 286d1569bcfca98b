SELECT
    product_row, products.account, link,
    coalesce(latest.stock, products.stock) AS stock,
    coalesce(latest.seller_rate, products.seller_rate) AS seller_rate,
    coalesce(latest.default_rate, products.default_rate) AS default_rate,
    coalesce(latest.total_rate, products.total_rate) AS total_rate,
    coalesce(latest.unit_price, products.price) AS price,
    coalesce(latest.est_commission, products.est_commission) AS est_commission,
    offer_id AS source_offer_id
FROM products
LEFT JOIN (
    SELECT * FROM parsed_offers
    WHERE NOT unparseable AND stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_link ORDER BY fetched_at DESC, offer_id DESC) = 1
) latest ON product_link = link
