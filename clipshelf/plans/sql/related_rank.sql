WITH RECURSIVE items AS (
    SELECT item_id, count(*) FILTER (is_target) AS in_links, count(*) FILTER (NOT is_target) AS out_links
    FROM (SELECT unnest([source, target]) AS item_id, unnest([false, true]) AS is_target FROM item_edges)
    GROUP BY item_id
),
scores AS (
    SELECT 0 AS step, item_id, 1 / count(*) OVER () AS score, in_links, out_links FROM items
    UNION ALL
    SELECT
        step + 1, item_id,
        (0.15 + 0.85 * sum(if(out_links = 0, score, 0)) OVER ()) / count(*) OVER ()
            + 0.85 * coalesce(inflow, 0),
        in_links, out_links
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score / out_links) AS inflow
        FROM scores JOIN item_edges ON source = item_id
        GROUP BY target
    ) ON target = item_id
    WHERE step < 20
)
SELECT item_id, score, in_links, out_links FROM scores WHERE step = 20
