-- Orders whose lines differ in their platform id.
SELECT
    order_number,
    count(DISTINCT [shopify_order_id]) AS fragment_count,
    count(DISTINCT shopify_order_id) AS distinct_ids,
    count(*) - count(shopify_order_id) AS lines_without_id,
    count(*) AS line_count,
    min(shopify_order_id) AS lowest_id,
    max(shopify_order_id) AS kept_id
FROM {{stg_order_items}}
GROUP BY ALL
HAVING fragment_count >= 2
