WITH posts AS (SELECT *, string_split(coalesce(product_links, ''), ',') AS links FROM manual_posts)
SELECT
    post_id, account, links,
    clip_file AS file,
    string_split(media_id, '.')[-1] AS album,
    CASE
        WHEN clip_file IS NULL THEN 'no_video'
        WHEN post_id IN (
            SELECT post_id
            FROM (SELECT post_id, unnest(links) AS link FROM posts) LEFT JOIN url_parts ON url = link
            WHERE regexp_full_match(segments[-2] || segments[-1], '[0-9]+') IS NOT TRUE
        ) THEN 'bad_links'
        WHEN clip_file NOT IN (SELECT path FROM media_files WHERE length > 0) THEN 'download'
        ELSE 'ready'
    END AS state,
    coalesce(caption, '') AS caption
FROM posts LEFT JOIN url_parts ON url = video_url
