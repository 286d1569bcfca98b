SELECT
    product_row, link, path_shop_id,
    segments[-2] AS tail_shop,
    CASE WHEN len(segments) >= 2 THEN segments[-1] END AS tail_product,
    coalesce(
        path_shop_id = shop_id AND tail_shop = shop_id::VARCHAR AND tail_product = product_id::VARCHAR, false
    ) AS agrees
FROM products LEFT JOIN url_parts ON url = link
