-- The line fact's rows, keys and coverage.
SELECT
    (SELECT count(*) FROM shopify_orders) AS staging_rows,
    count(*) AS fact_rows,
    count(*) FILTER (copy = 2) AS duplicate_order_item_keys,
    (SELECT count(*) FROM {{unmatched_product_lines}}) AS unmatched_fact_rows,
    ifnull(sum(ifnull(accounts, 1)), 0)::BIGINT AS customer_join_rows,
    count(customer_email) FILTER (accounts IS NULL) AS unmatched_fact_rows_with_email
FROM (SELECT *, row_number() OVER (PARTITION BY order_item_key) AS copy FROM {{fct_order_items}})
LEFT JOIN (
    SELECT customer_email, count(*) AS accounts FROM {{dim_customers}} GROUP BY ALL
) USING (customer_email)
