-- The 50 report rows with the most units.
FROM {{product_performance_by_family}}
ORDER BY units_sold DESC NULLS LAST, product_family_key NULLS FIRST, product_family_name NULLS FIRST
LIMIT 50
