-- Scores from the number of customers who are strictly worse, which is a rank less one.
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM (
    SELECT
        customer_email,
        (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
        count(*) AS order_count,
        sum(ifnull(order_total, 0))::DECIMAL(38, 2) AS spend
    FROM {{standing_orders}}
    WHERE customer_email IS NOT NULL AND created_at_ts < '2026-01-01'
    GROUP BY ALL
)
