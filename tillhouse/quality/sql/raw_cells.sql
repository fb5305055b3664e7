-- Every cell of the three raw exports, as written and trimmed.
SELECT *, trim(raw_value, {{white_space}}) AS core
FROM (
    SELECT 'shopify_orders' AS table_name, *
    FROM shopify_orders UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shopify_products', *
    FROM shopify_products UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shopify_customers', *
    FROM shopify_customers UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
)
