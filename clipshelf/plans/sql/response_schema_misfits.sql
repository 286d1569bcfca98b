WITH declared AS (
    SELECT replace(replace(place, 'CARD', 'OFFER.batch_item_for_item_card_full'), 'OFFER', '$.data.list[]') AS parent,
           parent || step AS path, declared_type
    FROM (VALUES
        ('$', '', 'object'), ('$', '.data', 'object'), ('$.data', '.list', 'array'), ('$.data.list', '[]', 'object'),
        ('OFFER', '.item_id', 'number'), ('OFFER', '.product_link', 'string'),
        ('OFFER', '.seller_commission_rate', 'string'), ('OFFER', '.default_commission_rate', 'string'),
        ('OFFER', '.batch_item_for_item_card_full', 'object'),
        ('CARD', '.name', 'string'), ('CARD', '.shopid', 'number'), ('CARD', '.shop_name', 'string'),
        ('CARD', '.price', 'string'), ('CARD', '.stock', 'number'), ('CARD', '.shop_rating', 'number'),
        ('CARD', '.historical_sold', 'number'), ('CARD', '.video_info_list', 'array'),
        ('CARD.video_info_list', '[]', 'object'), ('CARD.video_info_list[]', '.default_format', 'object'),
        ('CARD.video_info_list[].default_format', '.url', 'string')
    ) fields (place, step, declared_type)
), seen AS (
    SELECT path, json_type, sum(occurrences)::BIGINT AS occurrences, sum(pages)::BIGINT AS pages,
           min(day) AS first_day, max(day) AS last_day
    FROM (
        SELECT path, json_type, occurrences, pages, day FROM daily_shapes WHERE json_type NOT IN ('null', 'invalid')
        UNION ALL
        SELECT path, declared_type, 0, 0, NULL FROM declared
    )
    GROUP BY path, json_type
), judged AS (
    SELECT * FROM seen LEFT JOIN declared USING (path)
)
SELECT
    path, json_type,
    CASE WHEN declared_type IS NULL THEN 'undeclared' WHEN json_type != declared_type THEN 'retyped' ELSE 'vanished' END
        AS finding,
    declared_type, occurrences, pages, first_day, last_day
FROM judged child
WHERE json_type IS DISTINCT FROM declared_type OR EXISTS (
    SELECT 1 FROM judged
    WHERE path = child.parent AND json_type = declared_type AND json_type = 'object'
      AND last_day > coalesce(child.last_day, '-infinity'::DATE)
)
