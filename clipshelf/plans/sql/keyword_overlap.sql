WITH finds AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS items
    FROM (SELECT DISTINCT lower(keyword) AS keyword, item_id FROM offers)
    WHERE keyword <> '' AND item_id IS NOT NULL
)
SELECT
    a.keyword AS keyword_a, b.keyword AS keyword_b, a.items AS items_a, b.items AS items_b,
    count(*) AS shared,
    count(*) / (a.items + b.items - count(*)) AS jaccard
FROM finds a JOIN finds b ON a.item_id = b.item_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.items, b.items
