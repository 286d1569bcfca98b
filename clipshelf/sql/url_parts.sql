-- Every URL in the tables with what can be read from its path.
SELECT
    url,
    regexp_replace(regexp_replace(url, '(?s)[?#].*', ''), '^(\s*[A-Za-z][A-Za-z0-9+.-]*:)?(//[^/]*)?', '')
        AS url_path,
    CASE WHEN regexp_full_match(string_split(url_path, '/')[3], '[0-9]+')
        THEN try_cast(string_split(url_path, '/')[3] AS BIGINT) END AS path_shop_id,
    [piece FOR piece IN string_split(url_decode(url_path), '/') IF piece NOT IN ('', '.')] AS segments,
    segments[-1] AS media_id,
    'data/videos/clips/' || media_id || '.mp4' AS clip_file
FROM (
    SELECT link AS url FROM products
    UNION SELECT link FROM videos
    UNION SELECT video_url FROM videos
    UNION SELECT video_url FROM publish_attempts
    UNION SELECT video_url FROM manual_posts
    UNION SELECT unnest(string_split(product_links, ',')) FROM manual_posts
    UNION SELECT batch_item_for_item_card_full.video_info_list[1].default_format.url FROM offers
)
