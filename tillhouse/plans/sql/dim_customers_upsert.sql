-- A merge ends where a rebuild from each account's newest row would.
WITH shopify_customers AS (
    SELECT DISTINCT ON (customer_id) *
    FROM (FROM shopify_customers UNION ALL BY NAME FROM customer_reexports)
    ORDER BY exported_at DESC NULLS LAST
)
FROM {{described_accounts}}
