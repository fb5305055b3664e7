-- The family report's revenue against the facts', with the keys and coverage behind it.
SELECT *, expected_gross_revenue - actual_gross_revenue AS difference
FROM (
    SELECT
        count(*) AS product_rows,
        count(DISTINCT product_key) AS distinct_product_keys,
        (SELECT count(*) FROM shopify_orders) AS staging_rows,
        (SELECT count(*) FROM {{fct_order_items}}) AS fact_rows,
        (SELECT count(DISTINCT order_item_key) FROM {{fct_order_items}}) AS distinct_order_item_keys,
        (SELECT count(*) FROM {{unmatched_product_lines}}) AS unmatched_fact_rows,
        (SELECT sum(gross_item_revenue)::DECIMAL(38, 2) FROM {{family_order_lines}})
            AS expected_gross_revenue,
        (SELECT sum(gross_family_revenue) FROM {{product_performance_by_family}})
            AS actual_gross_revenue
    FROM {{dim_products_historical}}
)
