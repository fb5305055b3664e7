-- Refunds spread over the lines with positive revenue.
SELECT
    product_family_key,
    count(DISTINCT order_number) AS order_count,
    count(DISTINCT order_number) FILTER (refund > 0) AS refunded_orders,
    sum(gross_item_revenue) AS gross_revenue,
    sum(refund::DOUBLE * gross_item_revenue / order_revenue) AS allocated_refund,
    allocated_refund / gross_revenue AS refund_rate
FROM (
    SELECT
        order_number, product_family_key, gross_item_revenue,
        greatest(refunded_amount, 0) AS refund,
        sum(gross_item_revenue) OVER (PARTITION BY order_number) AS order_revenue
    FROM {{family_order_lines}} JOIN {{fct_orders}} USING (order_number)
    WHERE gross_item_revenue > 0
)
GROUP BY product_family_key
