-- One row per family key.
SELECT
    product_family_key,
    first(product_family_name ORDER BY in_catalog_export DESC, product_family_name) AS family_name,
    min(nullif(lower(trim(type, {{white_space}})), '')) AS product_type,
    count(*) AS product_count,
    count(*) FILTER (in_catalog_export) AS catalog_product_count
FROM {{dim_products_historical}} JOIN {{product_family_map}} USING (product_key)
GROUP BY ALL
