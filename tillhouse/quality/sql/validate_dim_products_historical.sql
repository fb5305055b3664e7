-- The historical dimension's grain and nameless catalog products.
SELECT
    count(*) AS row_count,
    count(product_key) FILTER (copy = 1) AS distinct_product_keys,
    count(*) FILTER (copy = 2) AS duplicate_product_keys,
    count(*) FILTER (in_catalog_export AND product_name IS NULL) AS null_catalog_product_name_rows
FROM (SELECT *, row_number() OVER (PARTITION BY product_key) AS copy FROM {{dim_products_historical}})
