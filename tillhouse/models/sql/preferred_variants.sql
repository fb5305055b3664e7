-- Staged catalog rows with their place in the order of preference; the lowest of a SKU is kept.
SELECT *, row_number() OVER (
    ORDER BY
        lower(status) IS DISTINCT FROM 'active',
        coalesce(trim(title, {{white_space}}), '') = '',
        price IS NULL,
        cost_per_item IS NULL,
        image_position NULLS LAST,
        [coalesce('+' || x, '') FOR x IN [
            handle, title, body_html, vendor, product_category, type, tags, published,
            option1_name, option1_value, option2_name, option2_value, option3_name, option3_value]],
        price, compare_at_price NULLS FIRST, inventory_quantity NULLS FIRST, weight_grams NULLS FIRST,
        [coalesce('+' || x, '') FOR x IN [
            variant_inventory_tracker, variant_inventory_policy, variant_fulfillment_service,
            variant_requires_shipping, variant_taxable, image_src, image_alt_text, variant_barcode,
            variant_image, variant_weight_unit]],
        cost_per_item, status NULLS FIRST
) AS place
FROM {{stg_products}}
