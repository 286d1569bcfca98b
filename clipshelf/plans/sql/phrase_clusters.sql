WITH RECURSIVE finds AS (
    SELECT DISTINCT * FROM (SELECT search_phrase, unnest(links) AS video_url FROM search_results)
    WHERE search_phrase IS NOT NULL AND contains(video_url, '/video/')
),
neighbours AS (
    SELECT DISTINCT a.search_phrase AS source, b.search_phrase AS target
    FROM finds a JOIN finds b USING (video_url)
),
reached AS (
    SELECT search_phrase, search_phrase AS origin FROM finds
    UNION
    SELECT target, origin FROM reached JOIN neighbours ON source = search_phrase WHERE origin < target
)
SELECT search_phrase, min(origin) AS cluster_phrase, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY search_phrase
