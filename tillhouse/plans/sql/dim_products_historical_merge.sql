-- A merge ends where a rebuild from all lines ever exported would.
WITH shopify_orders AS (FROM shopify_orders UNION ALL BY NAME FROM order_reexports)
SELECT
    product_key, normalized_sku, normalized_product_name, sku, product_name, handle, vendor, tags,
    price, in_catalog_export, seen_in_orders, source_type
FROM {{dim_products_historical}}
