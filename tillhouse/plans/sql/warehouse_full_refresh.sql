-- The size and distinct keys of every model that a refresh builds.
SELECT
    model,
    CASE model[:3] WHEN 'stg' THEN 'staging' WHEN 'pro' THEN 'analysis' ELSE 'marts' END AS layer,
    ifnull(len(keys), 0) AS row_count,
    ifnull(list_unique(keys), 0)::BIGINT AS distinct_keys
FROM (
    SELECT 'stg_order_items', list(order_number) FROM {{stg_order_items}}
    UNION ALL SELECT 'stg_orders', list(order_number) FROM {{stg_orders}}
    UNION ALL SELECT 'stg_products', list(sku) FROM {{stg_products}}
    UNION ALL SELECT 'stg_customers', list(customer_email) FROM {{stg_customers}}
    UNION ALL SELECT 'dim_products', list(sku) FROM {{dim_products}}
    UNION ALL SELECT 'dim_products_historical', list(product_key) FROM {{dim_products_historical}}
    UNION ALL SELECT 'dim_customers', list(customer_email) FROM {{dim_customers}}
    UNION ALL SELECT 'fct_order_items', list(order_item_key) FROM {{fct_order_items}}
    UNION ALL SELECT 'fct_orders', list(order_number) FROM {{fct_orders}}
    UNION ALL SELECT 'product_performance_by_family', list(product_family_key)
    FROM {{product_performance_by_family}}
) models (model, keys)
