SELECT
    CASE
        WHEN run_id IS NULL THEN 'all'
        WHEN keyword_pos IS NULL THEN 'run'
        WHEN page_no IS NULL THEN 'search'
        ELSE 'page'
    END AS level,
    run_id, keyword_pos, page_no,
    count(*) AS pages,
    count(*) FILTER (accepted) AS accepted_pages,
    coalesce(sum(offers) FILTER (accepted), 0)::BIGINT AS offers
FROM judged_pages
GROUP BY ROLLUP (run_id, keyword_pos, page_no)
