WITH pieces AS (
    SELECT post_id, account, link, place, len(links) AS links, segments[-2] AS shop_id, segments[-1] AS item_id
    FROM (
        SELECT *, unnest(links) AS link, generate_subscripts(links, 1) AS place
        FROM (SELECT *, string_split(coalesce(product_links, ''), ',') AS links FROM manual_posts)
        WHERE video_url IN (SELECT url FROM url_parts WHERE media_id IS NOT NULL)
    )
    LEFT JOIN url_parts ON url = link
    QUALIFY bool_and(regexp_full_match(shop_id || item_id, '[0-9]+') IS TRUE) OVER (PARTITION BY post_id)
)
SELECT post_id, place::INT AS call_no, account, true AS is_like, link, shop_id, item_id FROM pieces
UNION ALL
SELECT post_id, (links + place)::INT, account, false, link, shop_id, item_id FROM pieces
