SELECT account, video_url, search_phrase, link, is_uploaded, is_new
FROM (
    SELECT *, false AS is_new FROM videos
    UNION ALL BY NAME
    SELECT run_finds.*, link, product_row, false AS is_uploaded, true AS is_new
    FROM run_finds JOIN products USING (account, search_phrase)
)
QUALIFY row_number()
    OVER (PARTITION BY account, video_url ORDER BY is_new, video_row, first_request, product_row) = 1
