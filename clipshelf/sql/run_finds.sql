-- The links of each run's last usable search for a phrase, with the id of its first.
SELECT account, run_id, search_phrase, first_request, unnest(links) AS video_url
FROM (
    SELECT *, min(request_id) OVER (PARTITION BY account, run_id, search_phrase) AS first_request
    FROM search_results
    WHERE usable
    QUALIFY request_id = max(request_id) OVER (PARTITION BY account, run_id, search_phrase)
)
