-- The current catalog: one row per SKU.
SELECT * EXCLUDE (source_title) FROM {{titled_variants}}
