"""Tests for benchmark decontamination against a brute-force reference."""

import re

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    generate_overlapping_documents,
    make_docs_with_conflicting_columns,
)
from tests.support.tables import create_df
from tillhouse.llm.decontamination import decontaminate, find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def normalize_and_tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(rows, benchmark_items, window=10):
    """Yield (doc_id, n_words, n_hit, matched item IDs, remaining words) for each row, by brute force."""
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        words = normalize_and_tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        words, hit_positions, matched_ids = normalize_and_tokenize(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        remaining_words = [
            word for position, word in enumerate(words) if position not in hit_positions
        ]
        yield doc_id, len(words), len(hit_positions), sorted(
            str(matched_id) for matched_id in matched_ids - {None}
        ), remaining_words


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 400], ids=["at once", "in parts"])
def test_find_contamination_matches_brute_force(spark, broadcast_bytes):
    rows = generate_overlapping_documents(seed=5)
    leaked_items = [
        (n * 3, rows[n][1][20:160].replace(" ", " -- ").replace("b", "B"))
        for n in range(5)
    ]
    benchmark_items = [
        *leaked_items,
        leaked_items[0],
        (100, leaked_items[1][1]),
        (None, rows[8][1][:150]),
        (7, "La, la!"),
        (8, "ba"),
    ]
    benchmark_items += [(20, None), (21, ""), (22, "?!")]

    result = find_contamination(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        create_df(spark, BENCHMARK_SCHEMA, benchmark_items),
        broadcast_bytes=broadcast_bytes,
    ).collect()

    actual = [
        (r.doc_id, r.n_words, r.n_hit, r.item_ids, normalize_and_tokenize(r.clean_text))
        for r in result
    ]
    assert sort_rows(actual) == sort_rows(
        reference_contamination(rows, benchmark_items)
    )


def test_removes_whole_documents_or_only_matching_passages(spark):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "So: Two plus two? Four."), (2, "two plus"), (3, "two"), (4, None)],
    )
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, "two plus two")])
    clean_rows = [(2, "two plus"), (3, "two"), (4, None)]

    assert sort_rows(decontaminate(docs, benchmark).collect()) == clean_rows
    assert sort_rows(decontaminate(docs, benchmark, False).collect()) == [
        (1, "So: Four."),
        *clean_rows,
    ]


def test_preserves_or_overwrites_extra_columns_with_empty_benchmark(spark):
    docs = make_docs_with_conflicting_columns(spark, "doc", "item_ids", "n_hit")
    empty_benchmark = create_df(spark, BENCHMARK_SCHEMA, [])
    row = find_contamination(docs, empty_benchmark).filter("doc_id = 1").first()
    assert (row.doc, row["odd.name"], row.item_ids, row.n_hit) == ("doc", [1], [], 0)
    assert sort_rows(decontaminate(docs, empty_benchmark).collect()) == sort_rows(
        docs.collect()
    )


def test_handles_empty_input(spark):
    assert find_contamination(
        create_df(spark, DOCUMENTS_SCHEMA, []),
        create_df(spark, BENCHMARK_SCHEMA, [(1, "a")]),
    ).isEmpty()
