-- Refund figures under six breakdowns.
WITH segmented AS (
    SELECT
        order_total,
        if(refunded_amount > 0, refunded_amount, NULL) AS refund,
        unnest(['all', 'order_month', 'order_source', 'payment_method', 'risk_level', 'shipping_country'])
            AS breakdown,
        unnest(['all', strftime(order_date, '%Y-%m'), order_source, payment_method, risk_level,
            shipping_country]) AS value
    FROM {{standing_orders}}
)
SELECT
    breakdown,
    ifnull(nullif(lower(trim(value, {{white_space}})), ''), 'unknown') AS segment,
    count(*) AS order_count,
    count(refund) AS refunded_orders,
    count(*) FILTER (refund >= order_total) AS fully_refunded_orders,
    sum(ifnull(refund, 0))::DECIMAL(38, 2) AS refunded_value,
    count(refund) / count(*) AS refund_rate
FROM segmented
GROUP BY ALL
