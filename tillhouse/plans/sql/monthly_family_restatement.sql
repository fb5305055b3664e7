-- The monthly family report on the first export against the one on the current rows.
SELECT
    order_month,
    product_family_key,
    ifnull(max(units_sold) FILTER (NOT is_current), 0) AS units_before,
    ifnull(max(units_sold) FILTER (is_current), 0) AS units_after,
    ifnull(max(gross_revenue) FILTER (NOT is_current), 0) AS revenue_before,
    ifnull(max(gross_revenue) FILTER (is_current), 0) AS revenue_after,
    revenue_after - revenue_before AS revenue_change
FROM (
    SELECT *, false AS is_current FROM {{product_revenue_monthly_by_family}}
    UNION ALL
    (
        WITH shopify_orders AS {{current_order_rows}}
        SELECT *, true FROM {{product_revenue_monthly_by_family}}
    )
)
GROUP BY order_month, product_family_key
HAVING units_before <> units_after OR revenue_change <> 0
