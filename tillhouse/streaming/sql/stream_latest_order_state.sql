-- Each re-exported order as its newest export has it.
SELECT
    order_number,
    count(DISTINCT exported_at) AS export_count,
    min(exported_at) AS first_exported_at,
    max(exported_at) AS last_exported_at,
    max(COLUMNS([
        'financial_status', 'fulfillment_status', 'cancelled_at_ts', 'order_total', 'refunded_amount'
    ])) FILTER (is_newest),
    count(*) FILTER (is_newest) AS line_item_count
FROM (
    SELECT *, exported_at = max(exported_at) OVER (PARTITION BY order_number) AS is_newest
    FROM {{stream_order_items_ingest}}
)
GROUP BY order_number
