-- Typed catalog rows that have a SKU. Any further raw column is passed on.
WITH renamed AS (
    SELECT * RENAME (
        variant_price AS price, variant_compare_at_price AS compare_at_price,
        variant_inventory_qty AS inventory_quantity, variant_grams AS weight_grams)
    FROM shopify_products
)
SELECT
    * EXCLUDE (
        variant_sku, price, compare_at_price, cost_per_item,
        inventory_quantity, weight_grams, image_position),
    trim(variant_sku, {{white_space}}) AS sku,
    TRY_CAST(regexp_extract(
        trim(COLUMNS(['price', 'compare_at_price', 'cost_per_item']), {{white_space}}),
        {{decimal_shape}}) AS DECIMAL(38, 9)),
    TRY_CAST(regexp_extract(
        trim(COLUMNS(['inventory_quantity', 'weight_grams', 'image_position']), {{white_space}}),
        {{integer_shape}}) AS BIGINT)
FROM renamed
WHERE sku <> ''
