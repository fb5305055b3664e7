-- SKUs on several rows of one order.
SELECT
    name AS order_number,
    lower(trim(lineitem_sku, {{white_space}})) AS normalized_sku,
    count(*) AS line_count,
    count(*) - count(DISTINCT whole_row) AS exact_repeats,
    sum(TRY_CAST(regexp_extract(trim(lineitem_quantity, {{white_space}}), {{integer_shape}}) AS BIGINT))
        ::BIGINT AS units
FROM shopify_orders whole_row
WHERE normalized_sku <> ''
GROUP BY ALL
HAVING line_count >= 2
