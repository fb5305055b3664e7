-- SKUs that were sold under several name slugs.
WITH lines AS (
    SELECT
        lower(trim(sku, {{white_space}})) AS normalized_sku,
        regexp_replace(
            nullif(lower(trim(product_name, {{white_space}})), ''), '[^a-z0-9]+', '_', 'g') AS name,
        quantity
    FROM {{stg_order_items}}
    WHERE normalized_sku <> ''
)
SELECT
    normalized_sku,
    count(DISTINCT name) AS distinct_names,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS units,
    first(name ORDER BY uses DESC, name) AS top_name,
    normalized_sku IN {{generic_skus}} AS is_generic
FROM (SELECT *, count(name) OVER (PARTITION BY normalized_sku, name) AS uses FROM lines)
GROUP BY normalized_sku
HAVING distinct_names >= 2
