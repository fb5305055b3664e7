"""Test induced suffix sorting and suffix-array deduplication against brute-force references."""

import os
import random
import tracemalloc

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    generate_overlapping_documents,
    prose,
    make_docs_with_conflicting_columns,
)
from tests.support.tables import create_df
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.suffix_sorting import PADDING, MemoryBudget, sorted_suffixes


def pad_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data + bytes(PADDING), np.uint8)


def reference_suffix_dedup(rows, length):
    """Yield (doc_id, n_bytes, removed_spans, kept_bytes) for each row, computed by brute force."""
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, data in sorted(texts):
        for start in range(len(data) - length + 1):
            min_rank_by_ngram.setdefault(data[start : start + length], rank)
    for (doc_id, _), (rank, data) in zip(rows, texts):
        spans = []
        for start in range(len(data) - length + 1):
            if min_rank_by_ngram[data[start : start + length]] < rank:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        yield doc_id, len(data), spans, b"".join(
            data[a:b] for a, b in zip(offsets[::2], offsets[1::2])
        )


@pytest.mark.parametrize("buffer_bytes", [512, 1 << 20])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00ab\xff", bytes(range(40))])
def test_suffix_and_lcp_arrays_match_naive_sort(alphabet, buffer_bytes):
    rng = random.Random(1)
    for size in (0, 1, 2, 3, 30, 400):
        random_bytes = bytes(rng.choices(alphabet, k=size))
        for data in (random_bytes, random_bytes[:90] * 4 + random_bytes[:7] * 20):
            order = sorted(
                range(len(data)), key=lambda start: data[start:], reverse=True
            )
            prefixes = [
                os.path.commonprefix([data[a:], data[b:]])
                for a, b in zip([len(data), *order], order)
            ]

            chunks = list(
                sorted_suffixes(pad_bytes(data), 40, MemoryBudget(buffer_bytes))
            )

            assert [start for starts, _ in chunks for start in starts] == order
            assert [lcp for _, lcps in chunks for lcp in lcps] == [
                min(len(prefix), 40) for prefix in prefixes
            ]


def test_suffix_sort_peak_memory_is_bounded():
    text = pad_bytes(prose(random.Random(2), 150_000).encode())
    buffer_bytes = 128 << 10
    tracemalloc.start()
    suffix_count = sum(
        len(starts)
        for starts, _ in sorted_suffixes(text, 50, MemoryBudget(buffer_bytes))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert suffix_count == len(text) - PADDING
    assert peak_bytes < 16 * buffer_bytes < 2 * suffix_count


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"length": 20, "block_bytes": 6000, "shard_bytes": 3000, "buffer_bytes": 8192},
    ],
    ids=["defaults", "many blocks, crowded routes and spills"],
)
def test_deduplication_matches_brute_force(spark, options):
    rows = generate_overlapping_documents(seed=3)

    result = remove_repeated_bytes(
        create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3), **options
    ).collect()

    actual = [
        (r.doc_id, r.n_bytes, [tuple(s) for s in r.removed_spans], bytes(r.kept_bytes))
        for r in result
    ]
    assert sort_rows(actual) == sort_rows(
        reference_suffix_dedup(rows, options.get("length", 50))
    )


def test_kept_text_drops_partial_utf8_characters(spark):
    shared_text = "0123456789" * 5
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, f"aé{shared_text}éz"), (2, f"bũ{shared_text}èy")]
    )

    second_doc = remove_repeated_bytes(docs_df).filter("doc_id = 2").first()

    assert (bytes(second_doc.kept_bytes), second_doc.kept_text) == (b"b\xc5\xa8y", "by")


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs_df = make_docs_with_conflicting_columns(spark, "block", "route", "N_BYTES")
    row = remove_repeated_bytes(docs_df).filter("doc_id = 1").first()
    assert (row.block, row.route, row["odd.name"], row.n_bytes) == (
        "block",
        "route",
        [1],
        13,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_df(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
