WITH new_offers AS (
    SELECT min(offer_id) AS offer_id, true AS is_new
    FROM parsed_offers offer
    ANTI JOIN products ON products.account = offer.account AND link = product_link
    WHERE eligible AND product_link IS NOT NULL
    GROUP BY offer.account, product_link
)
SELECT
    keyword,
    count(DISTINCT run_id) AS runs,
    count(*) AS offers,
    count(*) FILTER (eligible) AS eligible,
    count(is_new) AS new_products,
    coalesce(sum(est_commission) FILTER (is_new), 0) AS new_commission
FROM parsed_offers LEFT JOIN new_offers USING (offer_id)
GROUP BY keyword
