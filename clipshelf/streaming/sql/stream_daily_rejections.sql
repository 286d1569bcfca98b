SELECT
    account,
    (fetched_at AT TIME ZONE 'UTC')::DATE AS day,
    count(*) AS offers,
    count(*) FILTER (eligible) AS eligible,
    count(*) FILTER (unparseable) AS unparseable,
    count(*) FILTER (low_rate) AS low_rate,
    count(*) FILTER (low_rating) AS low_rating,
    count(*) FILTER (low_sales) AS low_sales,
    count(*) FILTER (low_stock) AS low_stock
FROM parsed_offers
GROUP BY account, day
