-- Activity and spend of each monthly cohort, by months since its first order.
WITH orders AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_email) AS cohort_month
    FROM {{standing_orders}}
    WHERE customer_email IS NOT NULL AND created_at_ts IS NOT NULL
)
SELECT
    *,
    active_customers / cohort_size AS retention_rate,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DOUBLE / cohort_size
        AS cumulative_revenue_per_customer
FROM (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, order_month)::INT AS month_offset,
        count(DISTINCT customer_email) AS active_customers,
        sum(ifnull(order_total, 0))::DECIMAL(38, 2) AS revenue
    FROM orders
    GROUP BY ALL
)
JOIN (
    SELECT cohort_month, count(DISTINCT customer_email) AS cohort_size FROM orders GROUP BY ALL
) USING (cohort_month)
