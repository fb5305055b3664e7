-- Every window of 35 words is listed, and removed everywhere if it starts in more than one place.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words) AS n_words FROM docs
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (
    SELECT doc, place, word, place + 34 <= n_words AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated
    FROM windows
),
uncovered AS (
    SELECT * FROM counted QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING)
),
kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM uncovered GROUP BY doc
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
