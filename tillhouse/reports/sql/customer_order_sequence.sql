-- Each buyer's orders in time.
SELECT
    order_number,
    customer_email,
    created_at_ts,
    row_number() OVER in_time AS order_sequence,
    (order_date - lag(order_date) OVER in_time)::INT AS days_since_previous,
    sum(ifnull(order_total, 0)) OVER in_time AS running_spend
FROM {{standing_orders}}
WHERE customer_email IS NOT NULL AND created_at_ts IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_email ORDER BY created_at_ts, order_number)
