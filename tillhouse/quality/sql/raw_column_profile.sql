-- The profile of each raw column.
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(raw_value) AS null_count,
    count(*) FILTER (core = '') AS empty_count,
    count(*) FILTER (core NOT IN ('', raw_value)) AS padded_count,
    count(DISTINCT raw_value) AS distinct_count,
    max(length(raw_value)) AS max_length
FROM {{raw_cells}}
GROUP BY ALL
