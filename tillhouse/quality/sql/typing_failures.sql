-- Nonblank raw values of typed columns that cannot be read.
SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM {{raw_cells}}
WHERE core <> '' AND CASE
    WHEN column_name IN (
            'id', 'lineitem_quantity', 'variant_inventory_qty', 'variant_grams', 'image_position',
            'customer_id', 'total_orders')
        THEN TRY_CAST(regexp_extract(core, {{integer_shape}}) AS BIGINT) IS NULL
    WHEN column_name IN (
            'lineitem_price', 'lineitem_compare_at_price', 'lineitem_discount', 'subtotal', 'shipping',
            'taxes', 'total', 'discount_amount', 'refunded_amount', 'variant_price',
            'variant_compare_at_price', 'cost_per_item', 'total_spent')
        THEN TRY_CAST(
            regexp_extract(core, {{decimal_shape}}) AS DECIMAL(38, 9)) IS NULL
    WHEN column_name IN ('created_at', 'paid_at', 'fulfilled_at', 'cancelled_at')
        THEN try_strptime(
            regexp_extract(core, {{time_shape}}), '%Y-%m-%d %H:%M:%S %z') IS NULL
END
GROUP BY ALL
