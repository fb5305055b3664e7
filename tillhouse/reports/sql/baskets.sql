-- The distinct families of each uncancelled order.
SELECT DISTINCT order_number, product_family_key AS family
FROM {{family_order_lines}}
WHERE product_family_key IS NOT NULL
