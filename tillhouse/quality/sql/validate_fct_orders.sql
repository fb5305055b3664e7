-- The order fact's rows, key, coverage, missing emails and refunds.
SELECT
    (SELECT count(DISTINCT name) FROM shopify_orders) AS staging_rows,
    count(*) AS fact_rows,
    count(*) FILTER (copy = 2) AS duplicate_order_numbers,
    ifnull(sum(ifnull(accounts, 1)), 0)::BIGINT AS customer_join_rows,
    count(customer_email) FILTER (accounts IS NULL) AS unmatched_fact_rows_with_email,
    count(*) - count(nullif(customer_email, '')) AS null_email_orders,
    count(*) FILTER (refunded_amount > 0) AS refunded_orders
FROM (SELECT *, row_number() OVER (PARTITION BY order_number) AS copy FROM {{fct_orders}})
LEFT JOIN (
    SELECT customer_email, count(*) AS accounts FROM {{dim_customers}} GROUP BY ALL
) USING (customer_email)
