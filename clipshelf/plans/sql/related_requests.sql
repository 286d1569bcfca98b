WITH wanted AS (
    SELECT try_cast(segments[-2] AS BIGINT) AS shop_id, try_cast(segments[-1] AS BIGINT) AS item_id, count(*) AS n
    FROM (SELECT link FROM products) JOIN url_parts ON url = link
    WHERE regexp_full_match(segments[-2] || segments[-1], '[0-9]+')
    GROUP BY ALL
),
latest AS (
    SELECT * FROM related_pages
    QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY lookup_id DESC) = 1
)
SELECT
    shop_id, item_id, n AS products,
    CASE
        WHEN lookup_id IS NULL THEN 'not_asked'
        WHEN data IS NULL THEN 'no_answer'
        WHEN data.items IS NULL THEN 'no_list'
        WHEN true IN [item.shopid IS NULL OR item.itemid IS NULL FOR item IN data.items] THEN 'broken_item'
    END AS reason
FROM wanted LEFT JOIN latest USING (shop_id, item_id)
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND reason IS NOT NULL
