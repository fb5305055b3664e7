-- Pairs of families in at least three baskets.
WITH baskets AS (SELECT *, count(*) OVER (PARTITION BY family) AS orders FROM {{baskets}})
SELECT
    *,
    pair_orders / orders_a AS confidence_a_to_b,
    pair_orders / orders_b AS confidence_b_to_a,
    pair_orders * (SELECT count(DISTINCT order_number) FROM baskets) / (orders_a * orders_b) AS lift
FROM (
    SELECT
        a.family AS family_a, b.family AS family_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.family < b.family
    GROUP BY ALL
    HAVING pair_orders >= 3
)
