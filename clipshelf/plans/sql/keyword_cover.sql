WITH RECURSIVE covers AS (
    SELECT account, keyword, list(DISTINCT product_link) AS links
    FROM parsed_offers
    WHERE eligible AND keyword <> '' AND product_link IS NOT NULL
    GROUP BY ALL
),
picks AS (
    SELECT DISTINCT account, 0 AS pick_no, '' AS keyword, 0::BIGINT AS gain, []::VARCHAR[] AS covered
    FROM covers
    UNION ALL
    SELECT account, pick_no + 1, keyword, len(together) - len(covered), together
    FROM (
        SELECT account, pick_no, covers.keyword, covered, list_distinct(covered || links) AS together
        FROM picks JOIN covers USING (account)
        WHERE pick_no < 5
    )
    WHERE len(together) > len(covered)
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY len(together) DESC, keyword) = 1
)
SELECT account, pick_no, keyword, gain AS new_links, len(covered) AS covered_links
FROM picks
WHERE pick_no > 0
