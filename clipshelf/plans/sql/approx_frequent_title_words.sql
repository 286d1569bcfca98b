SELECT word, count(DISTINCT offer_id) AS offers, word IN (SELECT lower(keyword) FROM offers) AS is_keyword
FROM (
    SELECT offer_id, unnest(string_split(lower(regexp_replace(name, '[^A-Za-z0-9 ]', '', 'g')), ' ')) AS word
    FROM parsed_offers
)
WHERE word <> ''
GROUP BY word
HAVING 100 * count(DISTINCT offer_id) >= (SELECT count(*) FROM parsed_offers)
