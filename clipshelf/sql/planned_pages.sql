-- The pages that each collect run must request.
SELECT
    run_id, keyword_pos::INT AS keyword_pos, (page_offset // 50)::INT AS page_no, account, keyword,
    page_offset::INT AS page_offset,
    greatest(0, least(50, wanted - page_offset))::INT AS page_limit
FROM (
    SELECT *, unnest(range(0, greatest(wanted, 1), 50)) AS page_offset
    FROM (
        SELECT *, unnest(pieces) AS keyword, generate_subscripts(pieces, 1) - 1 AS keyword_pos
        FROM (
            SELECT
                run_id, account, coalesce(offer_limit, 50) AS wanted,
                if(replace(keywords, ',', '') <> '', string_split(replace(keywords, '-', ' '), ','), [''])
                    AS pieces
            FROM collect_runs
        )
    )
)
