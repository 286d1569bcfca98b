SELECT
    (fetched_at AT TIME ZONE 'UTC')::DATE AS day,
    count(*) AS pages,
    count(*) FILTER (has_captcha) AS captcha,
    count(*) FILTER (NOT usable AND NOT has_captcha) AS no_panel,
    count(*) FILTER (usable AND len(links) = 0) AS no_links,
    count(*) FILTER (len(links) > 0) AS with_links,
    sum(len(links))::BIGINT AS links
FROM search_results
GROUP BY day
