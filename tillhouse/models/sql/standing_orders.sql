-- Uncancelled orders with their UTC date and month; a blank email is null.
SELECT
    * REPLACE (nullif(customer_email, '') AS customer_email),
    created_at_ts::DATE AS order_date,
    date_trunc('month', created_at_ts)::DATE AS order_month
FROM {{fct_orders}}
WHERE cancelled_at_ts IS NULL
