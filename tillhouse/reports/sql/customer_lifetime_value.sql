-- Lifetime figures per buyer.
SELECT
    customer_email,
    customer_email IN (SELECT customer_email FROM {{dim_customers}}) AS has_account,
    count(*) AS order_count,
    sum(ifnull(order_total, 0))::DECIMAL(38, 2) AS revenue,
    sum(ifnull(refunded_amount, 0))::DECIMAL(38, 2) AS refunds,
    sum(ifnull(order_total, 0) - ifnull(refunded_amount, 0))::DECIMAL(38, 2) AS lifetime_value,
    (trunc(sum(order_total) * 1000)::BIGINT // count(order_total) * 0.001)::DECIMAL(38, 2)
        AS average_order_value,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM {{standing_orders}}
WHERE customer_email IS NOT NULL
GROUP BY customer_email
