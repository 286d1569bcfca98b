-- The products that each known run keeps: from its parsed offers if it has any, else from its raw pages.
SELECT run_id, collect_runs.account, search_phrase
FROM listed_products JOIN collect_runs USING (run_id)
WHERE (offer_id IS NOT NULL) = (run_id IN (SELECT run_id FROM offers))
QUALIFY collect_runs.headed IS NOT TRUE OR row_number() OVER (
    PARTITION BY run_id, coalesce(keyword_pos::VARCHAR, keyword) ORDER BY offer_id, page_no, list_pos
) = 1
