-- Fact lines without a historical product.
SELECT order_number, order_item_number, product_key, sku, product_name, quantity, gross_item_revenue
FROM {{fct_order_items}} ANTI JOIN {{dim_products_historical}} USING (product_key)
