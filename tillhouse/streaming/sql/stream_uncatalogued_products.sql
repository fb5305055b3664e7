-- Product keys of re-exported lines that the historical dimension lacks.
SELECT
    product_key,
    min(product_name) AS example_name,
    count(*) AS line_count,
    min(exported_at) AS first_exported_at,
    min(created_at_ts) AS first_sold_at
FROM (WITH descriptions AS {{stream_order_items_ingest}} FROM {{keyed_descriptions}})
ANTI JOIN {{dim_products_historical}} USING (product_key)
WHERE product_key IS NOT NULL
GROUP BY ALL
