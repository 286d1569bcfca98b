SELECT
    account, (row_number() OVER (PARTITION BY account ORDER BY videos DESC, creator))::INT AS creator_rank,
    creator, videos, uploaded
FROM (
    SELECT
        account,
        substr(segments[1], 2) AS creator,
        count(DISTINCT segments[3]) AS videos,
        count(DISTINCT segments[3]) FILTER (is_uploaded) AS uploaded
    FROM videos JOIN url_parts ON url = video_url
    WHERE len(segments) = 3 AND starts_with(segments[1], '@') AND segments[2] = 'video'
    GROUP BY ALL
)
QUALIFY creator_rank <= 10
