-- Sold products ranked by revenue and by units.
SELECT
    totals.*, product_name, source_type,
    rank() OVER (ORDER BY gross_revenue DESC NULLS LAST) AS revenue_rank,
    rank() OVER (ORDER BY units_sold DESC NULLS LAST) AS units_rank
FROM (
    SELECT
        product_key,
        count(DISTINCT order_number) AS order_count,
        sum(quantity)::BIGINT AS units_sold,
        sum(gross_item_revenue)::DECIMAL(38, 2) AS gross_revenue,
        sum(net_item_revenue_before_refunds)::DECIMAL(38, 2) AS net_revenue
    FROM {{family_order_lines}}
    GROUP BY ALL
) totals
LEFT JOIN {{dim_products_historical}} USING (product_key)
