-- The catalog dimension's grain and missing titles.
SELECT
    count(*) AS row_count,
    count(sku) FILTER (copy = 1) AS distinct_skus,
    count(*) FILTER (copy = 2) AS duplicate_skus,
    count(*) - count(title) AS null_title_rows
FROM (SELECT *, row_number() OVER (PARTITION BY sku) AS copy FROM {{dim_products}})
