SELECT
    request_id, (generate_subscripts(links, 1) - 1)::INT AS link_pos, search_phrase, unnest(links) AS video_url
FROM search_results
