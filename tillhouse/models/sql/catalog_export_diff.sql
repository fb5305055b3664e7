-- The latest snapshot against the current catalog.
WITH exports AS (
    SELECT *, true AS is_new FROM shopify_products
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM catalog_snapshots QUALIFY exported_at = max(exported_at) OVER ()
), kept AS (
    WITH shopify_products AS (FROM exports)
    SELECT DISTINCT ON (sku, is_new) * FROM {{preferred_variants}} ORDER BY place
)
SELECT
    sku,
    if(count(*) = 2, 'repriced', if(bool_or(is_new), 'added', 'deleted')) AS change_type,
    arg_max(handle, is_new) AS handle,
    max(price) FILTER (NOT is_new) AS old_price,
    max(price) FILTER (is_new) AS new_price
FROM kept
GROUP BY sku
HAVING count(*) = 1 OR old_price IS DISTINCT FROM new_price
