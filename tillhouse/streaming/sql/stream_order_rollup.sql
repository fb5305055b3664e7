-- The stream ends where the batch roll-up does.
SELECT
    order_number, shopify_order_id, customer_email, created_at_ts, cancelled_at_ts,
    financial_status, order_total, refunded_amount, total_items, line_item_count
FROM {{stg_orders}}
