-- Accounts clustered by shared email, phone or address.
WITH contacts AS (
    SELECT
        customer_id,
        nullif(lower(trim(COLUMNS('(email|address1|zip|country_code)$'), {{white_space}})), '') AS '\1',
        [regexp_replace(x, '[^0-9]', '', 'g') FOR x IN [phone, default_address_phone]] AS phones
    FROM shopify_customers
), traits AS MATERIALIZED (
    SELECT customer_id AS member, if(email IS NULL, NULL, ['email', email]) AS trait FROM contacts
    UNION
    SELECT customer_id, [address1, zip, country_code]
    FROM contacts
    WHERE address1 || zip || country_code IS NOT NULL
    UNION
    SELECT customer_id, ['phone', digits]
    FROM (SELECT customer_id, unnest(phones) AS digits FROM contacts)
    WHERE length(digits) >= 7 AND replace(digits, digits[1], '') <> ''
)
SELECT member AS customer_id, lowest AS cluster_id, count(*) OVER (PARTITION BY lowest) AS cluster_size
FROM {{lowest_linked_member}}
