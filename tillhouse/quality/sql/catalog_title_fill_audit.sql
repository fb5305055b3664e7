-- What the title repair did to each SKU that needed it.
SELECT sku, source_title, title, CASE
    WHEN title IS NULL THEN 'missing'
    WHEN coalesce(trim(source_title, {{white_space}}), '') = '' THEN 'inherited'
    WHEN title <> trim(source_title, {{white_space}}) THEN 'cleaned'
END AS outcome
FROM {{titled_variants}}
WHERE outcome IS NOT NULL
