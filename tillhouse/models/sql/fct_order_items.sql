-- Every staged line, numbered by its content, keyed and priced.
WITH descriptions AS (
    SELECT * EXCLUDE (
        order_subtotal, order_shipping, order_taxes, order_total, order_discount_amount, refunded_amount)
    FROM {{stg_order_items}}
)
SELECT
    * EXCLUDE (normalized_sku, normalized_product_name),
    row_number() OVER by_content AS order_item_number,
    order_number || '-' || printf('%03d', order_item_number)[:3] AS order_item_key,
    quantity * lineitem_price AS gross_item_revenue,
    gross_item_revenue - ifnull(lineitem_discount, 0) AS net_item_revenue_before_refunds
FROM {{keyed_descriptions}}
WINDOW by_content AS (
    PARTITION BY order_number
    ORDER BY
        concat(sku), concat(product_name), ifnull(quantity, 0), ifnull(lineitem_price, 0),
        shopify_order_id NULLS FIRST,
        [coalesce('+' || x, '') FOR x IN [
            sku, product_name, customer_email, created_at_ts::TEXT, paid_at_ts::TEXT,
            fulfilled_at_ts::TEXT, cancelled_at_ts::TEXT, financial_status, fulfillment_status,
            lineitem_fulfillment_status, currency, order_source, risk_level]],
        quantity NULLS FIRST, lineitem_price NULLS FIRST,
        compare_at_price NULLS FIRST, lineitem_discount NULLS FIRST,
        [coalesce('+' || x, '') FOR x IN [
            vendor, billing_city, billing_province, billing_country, shipping_city,
            shipping_province, shipping_country, payment_method, shipping_method, tags]]
)
