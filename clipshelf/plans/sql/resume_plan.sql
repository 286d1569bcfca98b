SELECT
    run_id, keyword_pos, account, keyword, resume_page,
    if(bool_or(landed AND page_no = resume_page), 'bad', 'missing') AS reason,
    count(*) AS pages_left,
    sum(page_limit)::BIGINT AS offers_left
FROM (
    SELECT
        planned_pages.*,
        fetched_at IS NOT NULL AS landed,
        min(page_no) FILTER (offers IS NULL) OVER (PARTITION BY run_id, keyword_pos) AS resume_page
    FROM planned_pages LEFT JOIN judged_pages USING (run_id, keyword_pos, page_no)
    WHERE run_id NOT IN (SELECT run_id FROM offers)
)
WHERE page_no >= resume_page
GROUP BY run_id, keyword_pos, account, keyword, resume_page
