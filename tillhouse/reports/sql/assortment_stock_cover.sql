-- Stock of listed products against the demand of the last 90 days of 2025.
WITH demand AS (
    SELECT
        product_key, sku, inventory_quantity, cost_per_item,
        if(inventory_quantity < 0, 0, inventory_quantity) AS on_hand,
        ifnull(sum(quantity) FILTER (order_date BETWEEN '2025-10-03' AND '2025-12-31'), 0)::BIGINT
            AS recent_units,
        max(order_date) AS last_sold_date
    FROM {{dim_products_historical}} LEFT JOIN {{family_order_lines}} USING (product_key)
    WHERE in_catalog_export AND product_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (on_hand, cost_per_item),
    if(recent_units > 0, 90 * on_hand / recent_units, NULL) AS days_of_cover,
    (on_hand * cost_per_item)::DECIMAL(38, 2) AS stock_value
FROM demand
