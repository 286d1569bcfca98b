-- Videos with the shop that their link names and the file that their URL names.
SELECT videos.*, product.path_shop_id AS shop_id, clip.media_id, clip.clip_file
FROM videos
LEFT JOIN url_parts product ON product.url = link
LEFT JOIN url_parts clip ON clip.url = video_url
