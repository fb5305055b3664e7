"""Tests for MinHash signatures against exact similarity, and duplicate clusters against an all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    sort_rows,
    prose,
    split,
    make_docs_with_conflicting_columns,
)
from tests.support.tables import create_df
from tillhouse.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tillhouse.llm.prob_minhash import Shingles, probability_jaccard, signatures


def weights(text):
    words = [word.encode().lower() for word in split(text)]
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(weights_a, weights_b):
    x, y = np.array(
        [
            (weights_a.get(shingle, 0), weights_b.get(shingle, 0))
            for shingle in weights_a | weights_b
        ]
    ).T
    shared = (x > 0) & (y > 0)
    return np.sum(1 / np.maximum(x / x[shared, None], y / y[shared, None]).sum(axis=1))


def reference_near_duplicate_classes(rows):
    """Yield (doc_id, class_id, class_size) for each row by comparing all pairs."""
    shingles = [weights(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if b not in clusters[a] and similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9:
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    for (doc_id, _), members in zip(rows, clusters):
        yield doc_id, min(
            {rows[member][0] for member in members} - {None}, default=None
        ), len(members)


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(8)
    base, line = prose(rng, 100), prose(rng, 10)
    texts = [
        base,
        replace_random_words(rng, base, 2),
        replace_random_words(rng, base, 9),
        f"{base} {f'{line} ' * 30}",
        line,
        "a b",
        None,
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    signature_matrix = signatures(shingles, 4000)

    for a, b in combinations(range(len(texts)), 2):
        exact_similarity = similarity(weights(texts[a]), weights(texts[b]))
        assert probability_jaccard(shingles[a], shingles[b]) == pytest.approx(
            exact_similarity
        )
        assert np.mean(signature_matrix[a] == signature_matrix[b]) == pytest.approx(
            exact_similarity, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [prose(random.Random(size), size) for size in (10, 30_000, 200)]
    batch_signatures = signatures(Shingles.of(pa.array(texts), 5), 160)
    assert batch_signatures.tolist() == [
        signatures(Shingles.of(pa.array([t]), 5), 160)[0].tolist() for t in texts
    ]


def test_clusters_match_all_pairs_reference(spark):
    rng = random.Random(9)
    original = prose(rng, 150)
    passage = prose(rng, 80)
    edit_chain = [prose(rng, 150)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    # Both groups are near the similarity threshold, so their buckets contain matching pairs that involve no pivot.
    variants = [
        replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(40)
    ]
    shared_prefix_texts = [
        f"{passage} {prose(rng, rng.choice([10, 20, 30]))}" for _ in range(30)
    ]
    near_duplicates = [
        replace_random_words(rng, text, 1)
        for text in variants[:10] + shared_prefix_texts[:10]
    ]
    at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    edge_cases = [
        None,
        "",
        " ",
        "short one",
        "Short  ONE",
        "short two",
        variants[0],
        "la " * 2000,
        "la " * 7,
    ]
    repetitive_texts = [
        f"{text[rng.randrange(80) :]} {f'{original[:60]} ' * rng.randrange(9)}"
        for text in variants[10:30]
    ]
    texts = (
        edit_chain
        + variants
        + shared_prefix_texts
        + near_duplicates
        + repetitive_texts
        + at_threshold
        + edge_cases
    )
    rows = list(zip(rng.sample(range(999), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], prose(rng, 50)),
        (None, edit_chain[3]),
        (None, prose(rng, 50)),
    ]

    result = near_duplicate_classes(create_df(spark, DOCUMENTS_SCHEMA, rows)).collect()

    assert sort_rows(row[:3] for row in result) == sort_rows(
        reference_near_duplicate_classes(rows)
    )
    assert all(row.is_representative == (row.doc_id == row.class_id) for row in result)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = make_docs_with_conflicting_columns(spark, "class_id", "text_digest", "doc")
    duplicated_docs = docs.union(docs).union(
        docs.withColumn("doc_id", docs.doc_id + 10)
    )
    assert sort_rows(drop_near_duplicates(duplicated_docs).collect()) == sort_rows(
        docs.collect()
    )


def test_handles_empty_input(spark):
    assert near_duplicate_classes(create_df(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
