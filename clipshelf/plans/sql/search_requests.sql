SELECT
    search_phrase,
    coalesce(array_to_string([
        if(regexp_full_match(piece, '(?i)sexy'), 'seksi', piece)
        FOR piece IN regexp_extract_all(search_phrase, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')
    ], ''), '') AS query_text,
    'https://clips.example/search/video?q=' || replace(url_encode(query_text), '%2F', '/') AS search_url,
    products
FROM (SELECT search_phrase, count(*) AS products FROM products WHERE search_phrase IS NOT NULL GROUP BY ALL)
