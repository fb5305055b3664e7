-- Cleaned accounts, with their raw id.
SELECT
    customer_id,
    TRY_CAST(regexp_extract(trim(customer_id, {{white_space}}), {{integer_shape}}) AS BIGINT)
        AS shopify_customer_id,
    lower(trim(email, {{white_space}})) AS customer_email,
    trim(COLUMNS('_name$|^default_address_|^phone$|^note$'), {{white_space}}),
    COLUMNS('^accepts_|^tax_exempt$|^tags$'),
    TRY_CAST(regexp_extract(
        trim(total_spent, {{white_space}}),
        {{decimal_shape}}) AS DECIMAL(38, 9)) AS total_spent,
    TRY_CAST(regexp_extract(trim(total_orders, {{white_space}}), {{integer_shape}}) AS BIGINT)
        AS total_orders
FROM shopify_customers
