-- Each offer page once, with its list of offers if it has one and whether it is accepted.
SELECT
    *,
    page_no >= 0 AND page_no + 1::BIGINT = count(offers) FILTER (page_no >= 0)
        OVER (PARTITION BY run_id, keyword_pos ORDER BY page_no) AS accepted
FROM (
    SELECT
        *,
        coalesce(json_valid(body), false) AS is_json,
        json_extract(CASE WHEN is_json THEN body END, '$.data.list') AS offer_list,
        CASE WHEN json_type(offer_list) = 'ARRAY' THEN json_array_length(offer_list)::INT END AS offers
    FROM (SELECT DISTINCT * FROM offer_pages)
)
