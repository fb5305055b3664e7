-- Per product key the best catalog row or, without one, the latest order line.
WITH descriptions AS (
    SELECT * RENAME (title AS product_name), true AS is_listing FROM {{dim_products}}
    UNION ALL BY NAME
    SELECT sku, product_name, vendor, tags, created_at_ts, false AS is_listing
    FROM {{stg_order_items}}
    WHERE trim(concat(sku, product_name), {{white_space}}) <> ''
)
SELECT DISTINCT ON (product_key)
    * EXCLUDE (is_listing, created_at_ts),
    is_listing AS in_catalog_export,
    bool_or(NOT is_listing) OVER (PARTITION BY product_key) AS seen_in_orders,
    if(is_listing, 'catalog', 'order_only_' || if(normalized_sku IS NULL, 'name', 'sku')) AS source_type
FROM {{keyed_descriptions}}
ORDER BY
    is_listing DESC,
    is_listing AND coalesce(trim(product_name, {{white_space}}), '') = '',
    is_listing AND coalesce(trim(vendor, {{white_space}}), '') = '',
    created_at_ts DESC NULLS LAST,
    sku NULLS FIRST, product_name NULLS FIRST, vendor NULLS FIRST, tags NULLS FIRST
