-- The lines of uncancelled orders with their order's date and buyer and their family.
SELECT
    order_number, order_item_number, o.order_date, o.customer_email,
    product_key, product_family_key, product_family_name,
    quantity, lineitem_price, compare_at_price, lineitem_discount,
    gross_item_revenue, net_item_revenue_before_refunds
FROM {{fct_order_items}}
JOIN {{standing_orders}} o USING (order_number)
LEFT JOIN {{product_family_map}} USING (product_key)
