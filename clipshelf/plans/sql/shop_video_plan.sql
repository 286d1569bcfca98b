SELECT
    item_id, video_url,
    'data/videos/shop/' || media_id AS file,
    path IS NOT NULL AS is_held,
    round_even(length / 1048576, 0)::BIGINT AS size_mb
FROM (
    SELECT item_id, coalesce(video_info_list[1].default_format.url, '') AS video_url
    FROM parsed_offers
    WHERE item_id IS NOT NULL
    QUALIFY offer_id = max(offer_id) OVER (PARTITION BY item_id)
)
LEFT JOIN url_parts ON url = video_url
LEFT JOIN media_files ON path = 'data/videos/shop/' || media_id AND length > 0
