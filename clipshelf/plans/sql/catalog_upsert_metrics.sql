WITH runs AS (
    SELECT account, run_id, count(*) AS new_rows FROM parsed_offers WHERE eligible GROUP BY ALL
),
links AS (
    SELECT account, link, NULL AS since_run FROM products
    UNION ALL
    SELECT account, product_link, run_id FROM parsed_offers WHERE eligible
),
sizes AS (
    SELECT account, run_id, new_rows, count(DISTINCT [link]) AS distinct_rows
    FROM runs JOIN links USING (account)
    WHERE since_run IS NULL OR since_run <= run_id
    GROUP BY ALL
)
SELECT
    account, run_id,
    coalesce(lag(distinct_rows) OVER (PARTITION BY account ORDER BY run_id), stored_rows, 0) AS existing_rows,
    new_rows,
    existing_rows + new_rows AS merged_rows,
    distinct_rows
FROM sizes LEFT JOIN (SELECT account, count(*) AS stored_rows FROM products GROUP BY account) USING (account)
