SELECT account, video_url, request_id, search_phrase, link
FROM (SELECT account, request_id, search_phrase, unnest(links) AS video_url FROM search_results)
JOIN products USING (account, search_phrase)
ANTI JOIN videos USING (account, video_url)
QUALIFY row_number() OVER (PARTITION BY account, video_url ORDER BY request_id, product_row) = 1
