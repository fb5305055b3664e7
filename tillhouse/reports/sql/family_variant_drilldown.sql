-- The sold products of each family with their share and rank.
SELECT
    variants.*, sku, product_name,
    units_sold / nullif(sum(units_sold) OVER (PARTITION BY product_family_key), 0) AS unit_share,
    row_number() OVER (PARTITION BY product_family_key ORDER BY units_sold DESC, product_key)
        AS variant_rank
FROM (
    SELECT
        product_family_key,
        product_key,
        sum(ifnull(quantity, 0))::BIGINT AS units_sold,
        sum(ifnull(gross_item_revenue, 0))::DECIMAL(38, 2) AS gross_revenue
    FROM {{family_order_lines}}
    GROUP BY ALL
) variants
JOIN {{dim_products_historical}} USING (product_key)
