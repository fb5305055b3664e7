-- Lines per year by how their SKU matches the current catalog.
WITH listed AS (SELECT sku FROM {{dim_products}}), classed AS (
    SELECT
        year(created_at_ts)::INT AS order_year,
        quantity,
        coalesce(lower(trim(sku, {{white_space}})), '') AS code,
        CASE
            WHEN code = '' THEN 'blank_sku'
            WHEN code IN {{generic_skus}} THEN 'generic_sku'
            WHEN sku IN (SELECT sku FROM listed) THEN 'exact'
            WHEN code IN (SELECT lower(sku) FROM listed) THEN 'normalized'
            ELSE 'not_in_catalog'
        END AS match_class
    FROM {{stg_order_items}}
)
SELECT
    order_year, match_class, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    count(*) / sum(count(*)) OVER (PARTITION BY order_year) AS line_share
FROM classed
GROUP BY order_year, match_class
