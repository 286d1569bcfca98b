SELECT
    run_id, keyword_pos, page_no, keyword,
    CASE
        WHEN NOT is_json THEN 'not_json'
        WHEN offers IS NULL THEN 'no_list'
        WHEN NOT accepted THEN 'after_stop'
        ELSE 'accepted'
    END AS status,
    offers
FROM judged_pages
