SELECT product_row, unnest(problems) AS problem, account
FROM (
    SELECT product_row, account, list_where(
        ['no_link', 'repeated_link', 'blank_title', 'no_shop', 'bad_rates', 'bad_commission'],
        [
            coalesce(link, '') = '',
            row_number() OVER (PARTITION BY account, link ORDER BY product_row) > 1,
            coalesce(replace(title, ' ', ''), '') = '',
            shop_id IS NULL,
            coalesce(total_rate <> seller_rate::HUGEINT + default_rate, true),
            NOT coalesce(
                isfinite(est_commission) AND isfinite(price)
                    AND abs(est_commission - seller_rate * price * 0.01) <= 0.01,
                false
            )
        ]
    ) AS problems
    FROM products
)
