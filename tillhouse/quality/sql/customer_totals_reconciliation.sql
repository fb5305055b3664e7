-- The platform's order counters against the orders found.
SELECT
    coalesce(['orders_higher', 'equal', 'export_higher'][sign(stated - found) + 2], 'unreadable')
        AS outcome,
    count(*) AS account_count,
    sum(stated)::BIGINT AS stated_orders,
    sum(found)::BIGINT AS found_orders,
    max(abs(stated - found)) AS max_gap
FROM (
    SELECT total_orders AS stated, ifnull(lifetime_order_count_from_orders, 0) AS found
    FROM {{dim_customers}}
)
GROUP BY ALL
