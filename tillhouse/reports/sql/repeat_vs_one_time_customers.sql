-- Orders by the kind of their customer.
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (
    SELECT
        if(customer_email IS NULL, 'anonymous', if(orders > 1, 'repeat', 'one_time')) AS customer_type,
        count(DISTINCT customer_email) AS customer_count,
        count(*) AS order_count,
        sum(ifnull(order_total, 0))::DECIMAL(38, 2) AS revenue,
        (trunc(sum(order_total) * 1000)::BIGINT // count(order_total) * 0.001)::DECIMAL(38, 2)
            AS average_order_value
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_email) AS orders FROM {{standing_orders}})
    GROUP BY ALL
)
