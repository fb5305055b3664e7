-- Accounts that have an email, with their raw id and that email's order history.
SELECT
    a.* EXCLUDE (
        default_address_company, default_address_address1, default_address_address2,
        default_address_phone, phone, note, tags),
    history.*
FROM {{typed_accounts}} a, LATERAL (
    SELECT
        min(created_at_ts) AS first_order_at,
        max(created_at_ts) AS last_order_at,
        nullif(count(*), 0) AS lifetime_order_count_from_orders
    FROM {{stg_orders}} o
    WHERE o.customer_email = a.customer_email
) history
WHERE a.customer_email <> ''
