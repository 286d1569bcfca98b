WITH steps AS (
    SELECT run_id, account,
           1 + (started_at >= '2024-04-29 00:00:00+00')::INT + (started_at >= '2024-05-20 00:00:00+00')::INT AS call_no
    FROM collect_runs
), brought AS (
    SELECT true AS is_product, run_id, link AS key FROM kept_listings
    UNION ALL
    SELECT DISTINCT false, run_id, video_url FROM run_finds SEMI JOIN kept_listings USING (run_id, account, search_phrase)
), stored AS (
    SELECT true AS is_product, account, link AS key FROM products UNION SELECT false, account, video_url FROM videos
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY is_product, account, key ORDER BY call_no, run_id) = 1 AS is_added
    FROM (SELECT *, 0 AS call_no FROM stored UNION ALL BY NAME SELECT * FROM steps LEFT JOIN brought USING (run_id))
)
SELECT
    run_id, account, call_no,
    count(*) FILTER (is_product) AS kept_offers,
    count(*) FILTER (NOT is_product) AS found_videos,
    count(*) FILTER (is_product AND is_added) AS products_added,
    count(*) FILTER (NOT is_product AND is_added) AS videos_added,
    (sum(products_added) OVER so_far)::BIGINT AS catalog_rows,
    (sum(videos_added) OVER so_far)::BIGINT AS video_rows
FROM judged
GROUP BY run_id, account, call_no
WINDOW so_far AS (PARTITION BY account ORDER BY call_no, run_id)
QUALIFY call_no > 0
