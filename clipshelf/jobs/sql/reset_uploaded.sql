SELECT
    product_row, account, link,
    if(is_reset, false, is_uploaded) AS is_uploaded,
    is_reset AND is_uploaded IS NOT FALSE AS changed
FROM (
    SELECT *, account = (
        SELECT account FROM products GROUP BY account ORDER BY count(*) DESC, account LIMIT 1
    ) AS is_reset
    FROM products
)
