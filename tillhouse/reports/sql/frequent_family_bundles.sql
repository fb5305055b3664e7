-- Sets of three or four families in at least five baskets, grown in alphabetical order.
WITH RECURSIVE baskets AS MATERIALIZED {{baskets}}, sets AS (
    SELECT order_number, [family] AS families FROM baskets
    UNION ALL
    SELECT order_number, list_append(families, family) AS grown
    FROM sets JOIN baskets USING (order_number)
    WHERE family > families[-1] AND len(families) < 4
    QUALIFY count(*) OVER (PARTITION BY grown) >= 5
)
SELECT
    families[1] AS family_1, families[2] AS family_2, families[3] AS family_3, families[4] AS family_4,
    len(families)::INT AS bundle_size,
    count(*) AS order_count
FROM sets
WHERE len(families) >= 3
GROUP BY families
