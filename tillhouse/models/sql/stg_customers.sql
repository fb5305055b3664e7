-- Cleaned accounts.
SELECT * EXCLUDE (customer_id) FROM {{typed_accounts}}
