-- The family of each historical product: its SKU or name without the longest size ending.
WITH texts AS (
    SELECT
        product_key, sku, product_name,
        coalesce(lower(trim(product_name, {{white_space}})), '') AS name,
        regexp_replace(
            normalized_sku, '-(' || array_to_string({{sku_sizes}}, '|') || ')$', '') AS stem,
        regexp_replace(
            regexp_replace(name, '[^a-z0-9]+', '_', 'g'),
            '_(' || array_to_string({{name_sizes}}, '|') || ')$', '') AS unsized_name
    FROM {{dim_products_historical}}
)
SELECT
    product_key,
    CASE
        WHEN NOT list_contains({{generic_skus}}, stem) THEN stem
        WHEN name <> '' AND NOT list_contains({{generic_names}}, name) THEN unsized_name
        ELSE lower(product_key)
    END AS product_family_key,
    [x FOR x IN [product_name, sku, product_key] IF trim(x, {{white_space}}) <> ''][1]
        AS product_family_name
FROM texts
