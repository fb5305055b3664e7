-- The size and distinct keys of the four merged marts.
SELECT
    model,
    'marts' AS layer,
    ifnull(len(keys), 0) AS row_count,
    ifnull(list_unique(keys), 0)::BIGINT AS distinct_keys
FROM (
    SELECT 'dim_customers', list(customer_email) FROM {{dim_customers_upsert}}
    UNION ALL SELECT 'dim_products_historical', list(product_key) FROM {{dim_products_historical_merge}}
    UNION ALL SELECT 'fct_order_items', list(order_item_key) FROM {{fct_order_items_upsert}}
    UNION ALL SELECT 'fct_orders', list(order_number) FROM {{fct_orders_upsert}}
) models (model, keys)
