WITH RECURSIVE neighbours AS (
    SELECT source, target FROM item_edges UNION SELECT target, source FROM item_edges
),
reached AS (
    SELECT source AS item_id, source AS origin FROM neighbours
    UNION
    SELECT target, origin FROM reached JOIN neighbours ON source = item_id WHERE origin < target
)
SELECT item_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY item_id
