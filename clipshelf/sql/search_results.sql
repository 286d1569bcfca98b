-- Each search page once with its outcome and links. Of the entities only &amp; is decoded here.
WITH pages AS (SELECT DISTINCT * FROM search_pages),
tags AS (
    SELECT request_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place
    FROM (
        SELECT request_id, regexp_extract_all(
            regexp_replace(html, '(?is)<!--.*?(-->|$)|<script.*?(</script>|$)|<style.*?(</style>|$)', '', 'g'),
            '</?[A-Za-z](?:"[^"]*"|''[^'']*''|[^>"''])*>'
        ) AS tags
        FROM pages
    )
),
elements AS (
    SELECT
        request_id, place,
        lower(regexp_extract(tag, '^<(/?[^\s/>]+)', 1)) AS element,
        trim(regexp_extract(tag, '(?i)\sid\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''') AS id,
        trim(regexp_extract(tag, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''') AS href
    FROM tags
),
landmarks AS (
    SELECT
        request_id,
        bool_or(id = 'verify-ele') AS has_captcha,
        min(place) FILTER (id = 'tabs-0-panel-search_video') AS panel
    FROM elements
    WHERE element = 'div'
    GROUP BY request_id
),
depths AS (
    SELECT *, sum(CASE element WHEN 'div' THEN 1 WHEN '/div' THEN -1 ELSE 0 END)
        OVER (PARTITION BY request_id ORDER BY place) AS depth
    FROM elements JOIN landmarks USING (request_id)
    WHERE place >= panel AND NOT has_captcha
),
found AS (
    SELECT request_id, list(replace(href, '&amp;', '&') ORDER BY place) AS links
    FROM (SELECT * FROM depths QUALIFY min(depth) OVER (PARTITION BY request_id ORDER BY place) > 0)
    WHERE element = 'a' AND starts_with(href, 'https://clips.example/@')
    GROUP BY request_id
)
SELECT
    request_id, run_id, account, search_phrase, fetched_at,
    coalesce(has_captcha, false) AS has_captcha,
    panel IS NOT NULL AND NOT has_captcha AS usable,
    coalesce(links, []) AS links
FROM pages LEFT JOIN landmarks USING (request_id) LEFT JOIN found USING (request_id)
