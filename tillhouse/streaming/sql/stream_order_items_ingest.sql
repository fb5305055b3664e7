-- All re-exported rows, typed.
WITH shopify_orders AS (
    SELECT * REPLACE (timezone('UTC', exported_at) AS exported_at) FROM order_reexports
)
FROM {{stg_order_items}}
