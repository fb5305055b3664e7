-- How the lines of each order agree on each order-level field.
WITH texts AS (
    SELECT COLUMNS(* EXCLUDE (
        sku, product_name, vendor, quantity, compare_at_price,
        lineitem_price, lineitem_discount, lineitem_fulfillment_status))::TEXT
    FROM {{stg_order_items}}
), per_order AS (
    SELECT
        field_name,
        count(DISTINCT value) FILTER (trim(value, {{white_space}}) <> '') AS versions,
        bool_and(coalesce(trim(value, {{white_space}}), '') <> '') AS on_every_line
    FROM texts UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (order_number))))
    GROUP BY field_name, order_number
)
SELECT
    field_name,
    count(*) FILTER (versions = 0) AS orders_missing,
    count(*) FILTER (versions = 1 AND NOT on_every_line) AS orders_partial,
    count(*) FILTER (versions = 1 AND on_every_line) AS orders_complete,
    count(*) FILTER (versions > 1) AS orders_conflicting
FROM per_order
GROUP BY ALL
