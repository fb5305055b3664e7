-- Order figures per month. The mean is rounded from whole thousandths, so it is exact.
SELECT
    order_month,
    count(*) AS order_count,
    count(DISTINCT customer_email) AS customer_count,
    sum(ifnull(order_total, 0))::DECIMAL(38, 2) AS revenue,
    sum(ifnull(order_discount_amount, 0))::DECIMAL(38, 2) AS discounts,
    sum(ifnull(refunded_amount, 0))::DECIMAL(38, 2) AS refunds,
    (trunc(sum(order_total) * 1000)::BIGINT // count(order_total) * 0.001)::DECIMAL(38, 2)
        AS average_order_value,
    avg(total_items) AS items_per_order
FROM {{standing_orders}}
GROUP BY ALL
