SELECT added.*, title, est_commission, is_new AS product_is_new
FROM (
    SELECT account, video_url, run_id, search_phrase, link
    FROM run_finds
    JOIN kept_listings USING (run_id, account, search_phrase)
    ANTI JOIN videos USING (account, video_url)
    QUALIFY row_number() OVER (PARTITION BY account, video_url ORDER BY first_request, arrival) = 1
) added
JOIN merged_catalog product
    ON product.account = added.account AND product.link IS NOT DISTINCT FROM added.link
