-- Orders whose lines do not add up to their subtotal.
SELECT
    order_number, line_gross, order_discount_amount, order_subtotal,
    line_gross - ifnull(order_discount_amount, 0) - order_subtotal AS difference,
    unpriced_lines
FROM {{fct_orders}} JOIN (
    SELECT
        order_number,
        sum(gross_item_revenue) AS line_gross,
        count(*) - count(gross_item_revenue) AS unpriced_lines
    FROM {{fct_order_items}}
    GROUP BY ALL
) USING (order_number)
WHERE (abs(difference) <= 0.01) IS NOT TRUE
