-- A gapless daily series with trailing sums.
WITH orders AS {{standing_orders}}, days AS (
    SELECT order_date, count(order_number) AS order_count,
        sum(ifnull(order_total, 0))::DECIMAL(38, 2) AS revenue
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        FROM orders
    ) calendar (order_date)
    LEFT JOIN orders USING (order_date)
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (ORDER BY order_date ROWS 27 PRECEDING) AS revenue_28d,
    lag(revenue, 364) OVER (ORDER BY order_date) AS revenue_year_before
FROM days
