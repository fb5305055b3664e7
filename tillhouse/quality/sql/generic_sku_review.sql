-- Products with a generic SKU, and stickers and greeting cards by name.
SELECT product_key, sku, product_name, source_type
FROM {{dim_products_historical}}
WHERE lower(trim(sku, {{white_space}})) IN {{generic_skus}}
    OR regexp_matches(lower(product_name), 'sticker|greeting card')
ORDER BY product_key NULLS FIRST
