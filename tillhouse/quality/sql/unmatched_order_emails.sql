-- Buyers without an account.
SELECT
    customer_email,
    count(*) AS order_count,
    sum(order_total) AS total_order_value,
    min(created_at_ts) AS first_order_at,
    max(created_at_ts) AS last_order_at
FROM {{fct_orders}} ANTI JOIN {{stg_customers}} USING (customer_email)
WHERE customer_email <> ''
GROUP BY ALL
