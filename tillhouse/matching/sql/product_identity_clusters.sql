-- Product keys clustered by shared name slugs.
WITH traits AS MATERIALIZED (
    SELECT
        product_key AS member,
        line_count,
        lower(trim(product_name, {{white_space}})) AS name,
        if(regexp_matches(name, '[a-z0-9]') AND NOT list_contains({{generic_skus}}, name),
            regexp_replace(name, '[^a-z0-9]+', '_', 'g'), NULL) AS trait
    FROM {{product_key_map}}
    WHERE product_key IS NOT NULL
)
SELECT
    member AS product_key,
    lowest AS cluster_key,
    count(*) OVER (PARTITION BY lowest) AS cluster_size,
    (sum(sum(line_count)) OVER (PARTITION BY lowest))::BIGINT AS cluster_lines
FROM {{lowest_linked_member}} JOIN traits USING (member)
GROUP BY member, lowest
