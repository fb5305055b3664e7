-- Gross margin per family, from the catalog version that held at each order's time.
WITH costed AS (
    SELECT DISTINCT ON (order_number, order_item_number)
        product_family_key, gross_item_revenue, quantity * cost_per_item AS cost
    FROM {{family_order_lines}}
    JOIN {{fct_orders}} USING (order_number)
    LEFT JOIN {{catalog_version_history}} v
        ON 'SKU|' || lower(v.sku) = product_key
        AND valid_from <= created_at_ts AND created_at_ts < ifnull(valid_to, 'infinity')
    WHERE gross_item_revenue IS NOT NULL
    ORDER BY v.sku
)
SELECT
    product_family_key,
    count(cost) AS costed_lines,
    count(*) - count(cost) AS uncosted_lines,
    (sum(gross_item_revenue) FILTER (cost IS NOT NULL))::DECIMAL(38, 2) AS costed_revenue,
    sum(cost)::DECIMAL(38, 2) AS cost_of_goods,
    sum(gross_item_revenue - cost)::DECIMAL(38, 2) AS gross_margin
FROM costed
GROUP BY ALL
