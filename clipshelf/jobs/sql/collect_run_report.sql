WITH landed AS (
    SELECT run_id, account, CASE
        WHEN run_id IN (SELECT run_id FROM offers) THEN 'parsed'
        WHEN run_id IN (SELECT run_id FROM offer_pages) THEN 'raw'
        ELSE 'none'
    END AS landing
    FROM collect_runs
),
searched AS (
    SELECT run_id, bool_or(usable) AS is_answered, arg_max(links, request_id) FILTER (usable) AS links
    FROM (SELECT DISTINCT * FROM run_products) LEFT JOIN search_results USING (run_id, account, search_phrase)
    GROUP BY run_id, search_phrase
)
SELECT
    landed.*,
    (SELECT count(*) FROM listings l WHERE l.run_id = landed.run_id AND (offer_id IS NULL) = (landing = 'raw'))
        AS offers,
    (SELECT count(*) FROM run_products p WHERE p.run_id = landed.run_id) AS kept,
    (SELECT count(*) FROM searched s WHERE s.run_id = landed.run_id) AS phrases,
    (SELECT count(*) FROM searched s WHERE s.run_id = landed.run_id AND is_answered) AS answered,
    (SELECT count(*) FROM searched s WHERE s.run_id = landed.run_id AND NOT is_answered) AS failed,
    (SELECT count(*) FROM searched s WHERE s.run_id = landed.run_id AND is_answered IS NULL) AS unsearched,
    (SELECT count(DISTINCT link) FROM (SELECT run_id, unnest(links) AS link FROM searched) s
        WHERE s.run_id = landed.run_id) AS videos
FROM landed
