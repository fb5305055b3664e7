-- The customer dimension.
SELECT * EXCLUDE (customer_id) FROM {{described_accounts}}
