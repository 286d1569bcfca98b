WITH phrases AS (SELECT run_id, account, search_phrase, count(*) AS products FROM run_products GROUP BY ALL)
SELECT
    run_id, account, search_phrase,
    'https://clips.example/search/video?q=' || replace(url_encode(coalesce(array_to_string([
        if(regexp_full_match(piece, '(?i)sexy'), 'seksi', piece)
        FOR piece IN regexp_extract_all(search_phrase, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')
    ], ''), '')), '%2F', '/') AS search_url,
    products,
    count(request_id) AS tries,
    CASE arg_max(has_captcha, request_id)
        WHEN true THEN 'captcha'
        WHEN false THEN 'no_panel'
        ELSE 'not_searched'
    END AS reason
FROM phrases LEFT JOIN search_results USING (run_id, account, search_phrase)
GROUP BY run_id, account, search_phrase, products
HAVING bool_or(usable) IS NOT TRUE
