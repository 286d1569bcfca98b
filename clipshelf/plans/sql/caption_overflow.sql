SELECT
    account, tags AS hashtags, budget::INT AS budget,
    count(*) AS products,
    count(*) FILTER (kept < title_length) AS cut_titles,
    count(*) FILTER (kept + 69 + length(tags) > 150) AS too_long,
    max(kept + 69 + length(tags))::INT AS longest
FROM (
    SELECT
        account,
        coalesce(hashtags, '') AS tags,
        coalesce(length(title), 0) AS title_length,
        81 - length(tags) AS budget,
        if(budget >= 0, least(title_length, budget), greatest(title_length + budget, 0)) AS kept
    FROM products
)
GROUP BY ALL
