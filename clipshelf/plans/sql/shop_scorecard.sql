SELECT shops.*, coalesce(videos, 0) AS videos, coalesce(waiting_videos, 0) AS waiting_videos
FROM (
    SELECT
        account, shop_id,
        first(shop_name ORDER BY product_row) AS shop_name,
        count(*) AS products,
        count(*) FILTER (stock > 1) AS in_stock,
        avg(est_commission) FILTER (isfinite(est_commission)) AS mean_commission,
        max(est_commission) FILTER (isfinite(est_commission)) AS best_commission
    FROM products
    WHERE shop_id IS NOT NULL
    GROUP BY ALL
) shops
LEFT JOIN (
    SELECT account, shop_id, count(*) AS videos, count(*) FILTER (NOT is_uploaded) AS waiting_videos
    FROM shop_videos
    GROUP BY ALL
) USING (account, shop_id)
