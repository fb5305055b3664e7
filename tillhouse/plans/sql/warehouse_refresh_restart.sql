-- A refresh that is resumed after staging keeps that layer and ends with the same rows.
SELECT model, if(layer = 'staging', 'kept', 'built') AS action, row_count
FROM {{warehouse_full_refresh}}
