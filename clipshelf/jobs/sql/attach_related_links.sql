SELECT
    product_row, account, link,
    CASE WHEN links IS NOT NULL THEN coalesce(array_to_string(links, ','), '') END AS related,
    len(links)::INT AS related_count
FROM products
LEFT JOIN (
    SELECT
        shop_id, item_id AS product_id,
        ['https://market.example/product/' || item.shopid || '/' || item.itemid FOR item IN data.items] AS built,
        if(list_count(built) = len(built), built, []) AS links
    FROM related_pages
    QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY lookup_id DESC) = 1
) USING (shop_id, product_id)
