-- Key values on more than one row of a mart.
SELECT model, key_value, count(*) AS row_count
FROM (
    SELECT 'dim_customers', customer_email FROM {{dim_customers}}
    UNION ALL SELECT 'dim_products', sku FROM {{dim_products}}
    UNION ALL SELECT 'dim_products_historical', product_key FROM {{dim_products_historical}}
    UNION ALL SELECT 'fct_order_items', order_item_key FROM {{fct_order_items}}
    UNION ALL SELECT 'fct_orders', order_number FROM {{fct_orders}}
) keys (model, key_value)
GROUP BY ALL
HAVING row_count > 1
