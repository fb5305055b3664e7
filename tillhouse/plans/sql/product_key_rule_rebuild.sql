-- Products and lines per source type, keyed without and with the generic SKUs.
WITH descriptions AS (
    SELECT sku, title AS product_name, true AS is_listing FROM {{dim_products}}
    UNION ALL SELECT lineitem_sku, lineitem_name, false FROM shopify_orders
), under_both_rules AS (
    SELECT
        is_listing,
        trim(concat(sku, product_name), {{white_space}}) <> '' AS names_a_product,
        unnest([false, true]) AS is_after,
        unnest([
            coalesce('SKU|' || nullif(lower(trim(sku, {{white_space}})), ''), product_key),
            product_key]) AS key
    FROM {{keyed_descriptions}}
), products AS (
    SELECT
        is_after,
        if(bool_or(is_listing), 'catalog', if(key ^@ 'SKU|', 'order_only_sku', 'order_only_name'))
            AS source_type,
        count(key) FILTER (NOT is_listing) AS lines
    FROM under_both_rules
    GROUP BY is_after, key
    HAVING bool_or(names_a_product)
)
SELECT
    source_type,
    count(*) FILTER (NOT is_after) AS products_before,
    count(*) FILTER (is_after) AS products_after,
    sum(if(is_after, 0, lines))::BIGINT AS lines_before,
    sum(if(is_after, lines, 0))::BIGINT AS lines_after
FROM products
GROUP BY ALL
