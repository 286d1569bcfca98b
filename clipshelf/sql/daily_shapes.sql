-- The values in each day's responses, counted by path and type.
WITH RECURSIVE nodes AS (
    SELECT run_id, keyword_pos, page_no, fetched_at::DATE AS day, '$' AS path, if(is_json, body, NULL)::JSON AS node,
           count(*) OVER (PARTITION BY fetched_at::DATE) AS day_pages
    FROM judged_pages
    UNION ALL
    SELECT run_id, keyword_pos, page_no, day, path || coalesce('.' || names[place], '[]'), child, day_pages
    FROM (
        SELECT * EXCLUDE (node, children), unnest(children) AS child, generate_subscripts(children, 1) AS place
        FROM (
            SELECT *, json_keys(node) AS names, json_extract(node, '$.*') || json_extract(node, '$[*]') AS children
            FROM nodes
        )
    )
    WHERE list_contains(names[place + 1:], names[place]) IS NOT TRUE
)
SELECT
    day, path,
    CASE json_type(node)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE if(node IS NULL, 'invalid', 'number')
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT (run_id, keyword_pos, page_no)) AS pages, day_pages,
    min(day) OVER (PARTITION BY path, json_type) AS first_day,
    max(day) OVER (PARTITION BY path, json_type) AS last_day
FROM nodes
GROUP BY day, path, json_type, day_pages
