SELECT
    path,
    CASE
        WHEN starts_with(path, 'data/videos/clips/') THEN 'clips'
        WHEN starts_with(path, 'data/videos/shop/') THEN 'shop'
        ELSE 'old'
    END AS area,
    string_split(path, '/')[-1] AS file_name,
    coalesce(string_split(file_name, '.')[-2], file_name) AS album,
    round_even(length / 1048576, 0)::BIGINT AS size_mb,
    length > 0 AS is_held
FROM media_files
