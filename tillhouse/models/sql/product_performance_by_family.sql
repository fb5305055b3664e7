-- Figures per family key and name. The mean is rounded from whole thousandths, so it is exact.
SELECT
    product_family_key,
    product_family_name,
    list_unique(list(order_number))::BIGINT AS orders_containing_family,
    sum(quantity)::BIGINT AS units_sold,
    sum(gross_item_revenue)::DECIMAL(38, 2) AS gross_family_revenue,
    (trunc(sum(gross_item_revenue) * 1000)::BIGINT // count(gross_item_revenue) * 0.001)
        ::DECIMAL(38, 2) AS avg_revenue_per_order_line,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM {{family_order_lines}}
GROUP BY ALL
