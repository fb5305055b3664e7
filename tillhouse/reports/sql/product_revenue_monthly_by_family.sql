-- Figures per month and family, with the calendar month before.
WITH cells AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        product_family_key,
        count(DISTINCT order_number) AS order_count,
        sum(quantity)::BIGINT AS units_sold,
        sum(gross_item_revenue)::DECIMAL(38, 2) AS gross_revenue
    FROM {{family_order_lines}}
    GROUP BY ALL
)
SELECT cells.*, earlier.gross_revenue AS previous_month_revenue
FROM cells LEFT JOIN cells earlier
    ON earlier.product_family_key IS NOT DISTINCT FROM cells.product_family_key
    AND earlier.order_month + INTERVAL 1 MONTH = cells.order_month
