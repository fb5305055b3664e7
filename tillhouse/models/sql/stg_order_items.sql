-- Typed order lines. A further raw column exported_at is passed on.
WITH renamed AS (
    SELECT * RENAME (
        id AS shopify_order_id, name AS order_number, source AS order_source,
        lineitem_sku AS sku, lineitem_name AS product_name, lineitem_quantity AS quantity,
        lineitem_compare_at_price AS compare_at_price, subtotal AS order_subtotal,
        shipping AS order_shipping, taxes AS order_taxes, total AS order_total,
        discount_amount AS order_discount_amount)
    FROM shopify_orders
)
SELECT
    COLUMNS('^(order_number|exported_at)$'),
    sku, product_name, currency, order_source, risk_level, vendor, tags,
    financial_status, fulfillment_status, lineitem_fulfillment_status, payment_method, shipping_method,
    billing_city, billing_province, billing_country, shipping_city, shipping_province, shipping_country,
    lower(trim(email, {{white_space}})) AS customer_email,
    TRY_CAST(regexp_extract(
        trim(COLUMNS(['shopify_order_id', 'quantity']), {{white_space}}),
        {{integer_shape}}) AS BIGINT),
    TRY_CAST(regexp_extract(
        trim(COLUMNS([
            'lineitem_price', 'compare_at_price', 'lineitem_discount', 'order_subtotal', 'order_shipping',
            'order_taxes', 'order_total', 'order_discount_amount', 'refunded_amount']), {{white_space}}),
        {{decimal_shape}}) AS DECIMAL(38, 9)),
    timezone('UTC', try_strptime(regexp_extract(
        trim(COLUMNS('^(created|paid|fulfilled|cancelled)_at$'), {{white_space}}),
        {{time_shape}}), '%Y-%m-%d %H:%M:%S %z')) AS '\1_at_ts'
FROM renamed
