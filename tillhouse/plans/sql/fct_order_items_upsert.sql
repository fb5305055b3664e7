-- A merge ends where a rebuild from the current rows would.
WITH shopify_orders AS {{current_order_rows}} FROM {{fct_order_items}}
