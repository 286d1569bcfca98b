SELECT
    run_id, keyword_pos, accepted_pages, accepted_offers, held_pages,
    CASE
        WHEN list_contains(landed, accepted_pages) THEN 'stopped'
        WHEN list_max(landed) > accepted_pages THEN 'gap'
        ELSE 'clear'
    END AS state
FROM (
    SELECT
        run_id, keyword_pos,
        count(*) FILTER (accepted) AS accepted_pages,
        coalesce(sum(offers) FILTER (accepted), 0)::BIGINT AS accepted_offers,
        count(offers) FILTER (NOT accepted) AS held_pages,
        list(page_no) AS landed
    FROM judged_pages
    GROUP BY ALL
)
