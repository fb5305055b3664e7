-- Every SKU in every export; a version starts wherever its presence or state changes.
WITH exports AS (
    SELECT *, TIMESTAMP '2026-01-01' AS exported_at FROM shopify_products
    UNION ALL BY NAME
    SELECT * REPLACE (timezone('UTC', exported_at) AS exported_at) FROM catalog_snapshots
), kept AS (
    WITH shopify_products AS (FROM exports)
    SELECT DISTINCT ON (sku, exported_at)
        sku, exported_at, {'price': price, 'cost_per_item': cost_per_item, 'status': lower(status)} AS state
    FROM {{preferred_variants}}
    ORDER BY place
), times AS (
    SELECT exported_at FROM exports UNION SELECT TIMESTAMP '2026-01-01'
), grid AS (
    SELECT sku, unnest((SELECT list(exported_at) FROM times)) AS exported_at
    FROM (SELECT DISTINCT sku FROM kept)
), changes AS (
    FROM grid LEFT JOIN kept USING (sku, exported_at)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sku ORDER BY exported_at)
)
SELECT
    sku,
    exported_at AS valid_from,
    lead(exported_at) OVER (PARTITION BY sku ORDER BY exported_at) AS valid_to,
    state.*,
    valid_to IS NULL AS is_current
FROM changes
QUALIFY state IS NOT NULL
