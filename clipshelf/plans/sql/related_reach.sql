WITH RECURSIVE reached (item_id, hops, origin_id) USING KEY (item_id) AS (
    SELECT DISTINCT product_id, 0, product_id FROM products WHERE product_id IS NOT NULL
    UNION ALL
    SELECT target, min(hops) + 1, min(origin_id)
    FROM reached JOIN item_edges ON source = item_id
    WHERE target NOT IN (SELECT item_id FROM recurring.reached)
    GROUP BY target
)
SELECT * FROM reached WHERE hops > 0
