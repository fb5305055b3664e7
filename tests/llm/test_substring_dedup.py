"""Tests for word n-gram deduplication against a brute-force reference."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    generate_overlapping_documents,
    split,
    make_docs_with_conflicting_columns,
)
from tests.support.tables import create_df
from tillhouse.llm import blocks
from tillhouse.llm.substring_dedup import remove_repeated_windows


def reference_substring_dedup(rows, window):
    """Yield (doc_id, n_words, n_removed, remaining words) for each row, by brute force."""
    tokenized_docs = [split(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_by_doc):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


@pytest.mark.parametrize(
    ("window", "minimiser", "fan_out"),
    [(35, 6, blocks.FAN_OUT), (2, 1, 3)],
    ids=["direct", "relayed"],
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, window, minimiser, fan_out
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    rows = generate_overlapping_documents(seed=4)
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)

    result = remove_repeated_windows(
        docs, window, minimiser, block_bytes=5000
    ).collect()

    actual = [
        (row.doc_id, row.n_words, row.n_removed, split(row.kept_text)) for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, window))


def test_preserves_whitespace_of_remaining_words(spark):
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, "x\ta b c y\n\nz"), (2, "w a\nb  c ")]
    )

    result = (
        remove_repeated_windows(docs, window=3, minimiser=2).orderBy("doc_id").collect()
    )

    assert [(row.kept_text, row.removed_spans) for row in result] == [
        ("x\ty\n\nz", [(2, 8)]),
        ("w ", [(2, 9)]),
    ]


def test_preserves_or_overwrites_extra_columns(spark):
    row = (
        remove_repeated_windows(
            make_docs_with_conflicting_columns(spark, "sender", "n_words")
        )
        .filter("doc_id = 1")
        .first()
    )
    assert (row.sender, row["odd.name"], row.n_words) == ("sender", [1], 3)


def test_handles_empty_input(spark):
    assert remove_repeated_windows(create_df(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
