-- The edges of the related-item graph.
SELECT DISTINCT item_id AS source, item.itemid AS target
FROM (SELECT item_id, unnest(data.items) AS item FROM related_pages)
WHERE item_id <> item.itemid
