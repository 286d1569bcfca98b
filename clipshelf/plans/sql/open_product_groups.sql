SELECT
    account, keyword,
    count(*) AS group_size,
    min(product_row) AS first_row,
    count(*) OVER (PARTITION BY account) AS account_groups
FROM products
WHERE NOT is_uploaded AND stock > 1 AND keyword IS NOT NULL
GROUP BY account, keyword
HAVING count(*) > 2
