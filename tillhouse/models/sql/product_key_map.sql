-- Every sold spelling of SKU and name with its product key.
WITH descriptions AS (
    SELECT lineitem_sku AS sku, lineitem_name AS product_name, count(*) AS line_count
    FROM shopify_orders
    GROUP BY ALL
)
FROM {{keyed_descriptions}}
