-- SKUs on several staged catalog rows.
SELECT
    lower(sku) AS normalized_sku,
    count(*) AS row_count,
    count(DISTINCT sku) AS spelling_count,
    count(DISTINCT handle) AS handle_count,
    count(*) FILTER (lower(status) = 'active') AS active_rows,
    count(*) FILTER (trim(title, {{white_space}}) <> '') AS titled_rows,
    min(price) AS min_price,
    max(price) AS max_price
FROM {{stg_products}}
GROUP BY ALL
HAVING row_count >= 2
