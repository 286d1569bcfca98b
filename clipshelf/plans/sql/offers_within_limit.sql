SELECT
    offer_id, run_id, keyword, product_link,
    row_number() OVER (PARTITION BY run_id, keyword ORDER BY offer_id) AS result_pos
FROM parsed_offers LEFT JOIN collect_runs USING (run_id)
QUALIFY result_pos <= coalesce(offer_limit, 50)
