-- The words from every place of a document are joined with every window of the benchmark.
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS doc,
        id,
        is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
),
placed AS MATERIALIZED (
    SELECT doc, id, is_item, place, n_words, list(word) OVER ahead AS next_words
    FROM (
        SELECT doc, id, is_item, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words) AS n_words
        FROM texts
    )
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
windows AS (
    SELECT CAST(id AS VARCHAR) AS item_id, next_words AS phrase
    FROM placed
    WHERE is_item AND len(next_words) = least(n_words, 10)
),
phrases AS (
    SELECT doc, place, next_words[:width] AS phrase
    FROM placed JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(next_words)
    WHERE NOT is_item
),
hits AS (
    SELECT doc, item_id, unnest(range(place, place + len(phrase))) AS hit FROM phrases JOIN windows USING (phrase)
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc)
WHERE NOT is_item
GROUP BY doc, id
