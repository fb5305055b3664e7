-- The kept row of each SKU with its repaired title, and the exported one as source_title.
WITH kept AS (
    SELECT DISTINCT ON (sku)
        * EXCLUDE (place) RENAME (title AS source_title),
        regexp_replace(
            nullif(trim(title, {{white_space}}), ''), '^size\s+[a-z0-9]+\s*-\s*', '', 'i') AS own_title,
        list_position({{catalog_sizes}}, regexp_extract(lower(sku), '-([^-]*)$', 1)) AS size,
        if(size IS NULL, lower(sku), regexp_replace(lower(sku), '-[^-]*$', '')) AS style
    FROM {{preferred_variants}}
    ORDER BY place
)
SELECT * EXCLUDE (own_title, size, style), coalesce(own_title, (
    SELECT sibling.own_title
    FROM kept sibling
    WHERE sibling.style = me.style AND sibling.own_title IS NOT NULL
        AND (me.size IS NULL OR sibling.size <= me.size)
    ORDER BY sibling.size NULLS LAST, sibling.sku
    LIMIT 1
)) AS title
FROM kept me
