-- Sold lines per day and family.
SELECT
    order_date,
    product_family_key,
    count(*) AS line_count,
    sum(ifnull(quantity, 0))::BIGINT AS units_sold,
    sum(ifnull(gross_item_revenue, 0))::DECIMAL(38, 2) AS gross_revenue
FROM {{family_order_lines}}
GROUP BY ALL
