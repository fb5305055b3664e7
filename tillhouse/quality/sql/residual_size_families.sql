-- Report rows whose family key ends in a size.
SELECT product_family_key, product_family_name, units_sold, gross_family_revenue
FROM {{product_performance_by_family}}
WHERE list_bool_or([ends_with(product_family_key, '_' || size) FOR size IN {{residual_sizes}}])
ORDER BY 3 DESC, 4 DESC, 1, 2
