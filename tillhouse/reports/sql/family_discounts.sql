-- Line discounts and markdowns per family.
SELECT
    product_family_key,
    count(*) AS line_count,
    count(*) FILTER (lineitem_discount > 0) AS discounted_lines,
    sum(gross_item_revenue)::DECIMAL(38, 2) AS gross_revenue,
    sum(ifnull(lineitem_discount, 0))::DECIMAL(38, 2) AS line_discounts,
    sum(quantity * greatest(compare_at_price - lineitem_price, 0))::DECIMAL(38, 2) AS markdown_value,
    line_discounts::DOUBLE / nullif(gross_revenue, 0) AS discount_rate
FROM {{family_order_lines}}
WHERE gross_item_revenue IS NOT NULL
GROUP BY product_family_key
