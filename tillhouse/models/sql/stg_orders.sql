-- One row per order number, each order field being its greatest value on any line.
SELECT
    order_number,
    max(COLUMNS(* EXCLUDE (
        order_number, sku, product_name, vendor, quantity, compare_at_price,
        lineitem_price, lineitem_discount, lineitem_fulfillment_status))),
    sum(quantity)::BIGINT AS total_items,
    count(*) AS line_item_count,
    list_unique(list(sku))::BIGINT AS distinct_sku_count
FROM {{stg_order_items}}
GROUP BY order_number
