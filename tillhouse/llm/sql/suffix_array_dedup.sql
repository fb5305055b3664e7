-- Every 50-byte string is listed, and removed wherever a document with a smaller id has it too.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
),
strings AS (
    SELECT doc, coalesce(doc_id, 9223372036854775807) AS holder, start, bytes[start:start + 49] AS string
    FROM (SELECT *, unnest(generate_series(1, n_bytes - 49)) AS start FROM docs)
),
stops AS (
    SELECT doc, start, true AS is_repeat FROM strings QUALIFY min(holder) OVER (PARTITION BY string) < holder
    UNION ALL
    SELECT doc, n_bytes + 1, false FROM docs
),
-- What is kept reaches from the end of one repeat to the start of the next.
gaps AS (
    SELECT *, lag(start + 50, 1, 1) OVER (PARTITION BY doc ORDER BY start) AS kept_from
    FROM stops
    QUALIFY start > kept_from OR kept_from = 1
),
kept AS (
    SELECT doc, doc_id, n_bytes, start, is_repeat, if(start > kept_from, hex(bytes[kept_from:start - 1]), '') AS digits
    FROM gaps JOIN docs USING (doc)
)
SELECT
    doc_id,
    n_bytes,
    CAST(n_bytes - sum(length(digits)) // 2 AS BIGINT) AS n_removed,
    count(*) FILTER (is_repeat) AS n_spans,
    sha256(unhex(string_agg(digits, '' ORDER BY start))) AS kept_sha256
FROM kept
GROUP BY doc, doc_id, n_bytes
