-- The customer dimension's grain and its coverage of orders.
WITH emails AS (SELECT customer_email, count(*) AS accounts FROM {{dim_customers}} GROUP BY ALL)
SELECT
    (SELECT ifnull(sum(accounts), 0)::BIGINT FROM emails) AS row_count,
    (SELECT count(*) FROM emails) AS distinct_emails,
    (SELECT count(*) FROM emails WHERE accounts > 1) AS duplicate_emails,
    ifnull(sum(ifnull(accounts, 1)), 0)::BIGINT AS total_orders,
    count(customer_email) FILTER (accounts IS NULL) AS unmatched_orders_with_email
FROM {{stg_orders}} LEFT JOIN emails USING (customer_email)
