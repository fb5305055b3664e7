-- Historical products per source type.
SELECT source_type, count(*) AS row_count FROM {{dim_products_historical}} GROUP BY ALL
