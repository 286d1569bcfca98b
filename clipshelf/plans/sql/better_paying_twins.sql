WITH titled AS (
    SELECT *, regexp_extract_all(lower(title), '[^ ]+') AS words
    FROM products
    WHERE shop_id IS NOT NULL AND isfinite(est_commission) AND len(words) > 0
)
SELECT
    own.product_row, own.account, own.link, own.est_commission,
    twin.product_row AS twin_row, twin.link AS twin_link, twin.est_commission AS twin_commission
FROM titled own
JOIN titled twin
    ON own.words = twin.words AND own.shop_id <> twin.shop_id AND twin.est_commission > own.est_commission
QUALIFY row_number() OVER (PARTITION BY own.product_row ORDER BY twin_commission DESC, twin_row) = 1
