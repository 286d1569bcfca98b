SELECT
    product.product_row, account, search_phrase, product.link,
    holder.product_row AS owner_row,
    holder.link AS owner_link,
    coalesce(product.est_commission > holder.est_commission AND NOT isnan(product.est_commission), false)
        AS pays_more
FROM products product
JOIN (
    SELECT * FROM products
    QUALIFY row_number() OVER (PARTITION BY account, search_phrase ORDER BY product_row) = 1
) holder USING (account, search_phrase)
WHERE product.link IS DISTINCT FROM holder.link
