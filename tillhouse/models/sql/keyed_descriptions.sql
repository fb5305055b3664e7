-- The rows of `descriptions`, which the surrounding statement defines, with their product key.
SELECT
    *,
    if(lower(trim(sku, {{white_space}})) IN {{generic_skus}},
        NULL, nullif(lower(trim(sku, {{white_space}})), '')) AS normalized_sku,
    if(normalized_sku IS NULL,
        regexp_replace(lower(trim(product_name, {{white_space}})), '[^a-z0-9]+', '_', 'g'),
        NULL) AS normalized_product_name,
    coalesce('SKU|' || normalized_sku, 'NAME|' || normalized_product_name) AS product_key
FROM descriptions
