-- The raw rows of each order's newest version; the first export has no time and is the oldest.
FROM (
    FROM shopify_orders
    UNION ALL BY NAME
    SELECT * REPLACE (timezone('UTC', exported_at) AS exported_at) FROM order_reexports
)
QUALIFY rank() OVER (PARTITION BY name ORDER BY exported_at DESC NULLS LAST) = 1
