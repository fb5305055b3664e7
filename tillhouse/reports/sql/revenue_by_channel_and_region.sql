-- Order figures by channel, country and province, with subtotals.
WITH placed AS (
    SELECT customer_email, order_total,
        ifnull(nullif(lower(trim(
            COLUMNS('^(?:order|shipping)_(source|country|province)$'), {{white_space}})), ''), 'unknown')
            AS '\1'
    FROM {{standing_orders}}
)
SELECT
    ['province', 'country', 'channel', 'total'][bit_count(grouping(source, country, province)) + 1]
        AS detail_level,
    source AS channel, country, province,
    count(*) AS order_count,
    count(DISTINCT customer_email) AS customer_count,
    sum(ifnull(order_total, 0))::DECIMAL(38, 2) AS revenue
FROM placed
GROUP BY ROLLUP (source, country, province)
HAVING order_count > 0
