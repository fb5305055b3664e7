-- Families in classes by their running share of revenue.
WITH families AS (
    SELECT product_family_key, sum(gross_item_revenue)::DECIMAL(38, 2) AS gross_revenue
    FROM {{family_order_lines}}
    WHERE product_family_key IS NOT NULL
    GROUP BY ALL
    HAVING gross_revenue > 0
), accumulated AS (
    SELECT
        *,
        row_number() OVER largest_first AS revenue_position,
        sum(gross_revenue) OVER largest_first AS so_far,
        sum(gross_revenue) OVER () AS total
    FROM families
    WINDOW largest_first AS (ORDER BY gross_revenue DESC, product_family_key)
)
SELECT * EXCLUDE (so_far, total), so_far::DOUBLE / total AS cumulative_share, CASE
    WHEN so_far - gross_revenue < 0.80 * total THEN 'A'
    WHEN so_far - gross_revenue < 0.95 * total THEN 'B'
    ELSE 'C'
END AS abc_class
FROM accumulated
