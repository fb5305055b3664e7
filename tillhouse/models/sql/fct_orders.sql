-- The order fact holds the staged orders' values.
FROM {{stg_orders}}
