SELECT
    offer_id, account, keyword, name,
    list_where(
        ['unparseable', 'rate', 'rating', 'sales', 'stock'],
        [unparseable, low_rate, low_rating, low_sales, low_stock]
    ) AS reasons
FROM parsed_offers
WHERE NOT eligible
