-- Each month's units and revenue by product type.
SELECT
    *,
    units_sold / nullif(sum(units_sold) OVER (PARTITION BY order_month), 0) AS unit_share,
    gross_revenue::DOUBLE / nullif(sum(gross_revenue) OVER (PARTITION BY order_month), 0) AS revenue_share
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        ifnull(product_type, 'unknown') AS product_type,
        count(DISTINCT product_family_key) AS family_count,
        sum(ifnull(quantity, 0))::BIGINT AS units_sold,
        sum(ifnull(gross_item_revenue, 0))::DECIMAL(38, 2) AS gross_revenue
    FROM {{family_order_lines}} LEFT JOIN {{dim_product_families}} USING (product_family_key)
    GROUP BY ALL
)
