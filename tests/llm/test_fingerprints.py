"""Tests for fingerprint similarity estimates against exact Jaccard similarity."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import replace_random_words, split, words
from tests.support.tables import create_df
from tillhouse.llm.fingerprints import Fingerprinter


def jaccard(text_a, text_b):
    a, b = (
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1))}
        for w in (split(text_a), split(text_b))
    )
    return len(a & b) / len(a | b)


def compare_fingerprints(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = create_df(spark, "one string, other string", pairs)
    fingerprints_df = pairs_df.select(
        *(
            fingerprinter.fingerprint(F.col(name)).alias(name)
            for name in pairs_df.columns
        )
    )
    return fingerprints_df.withColumn(
        "likeness", fingerprinter.likeness(F.col("one"), F.col("other"))
    ).collect()


@pytest.mark.parametrize(
    "fingerprinter", [Fingerprinter(), Fingerprinter(bins=512, bits=1)], ids=repr
)
@pytest.mark.parametrize(
    "size", [12, 60, 1500], ids=["nearly all bins empty", "most empty", "all filled"]
)
def test_similarity_estimate_is_accurate_and_unbiased(spark, fingerprinter, size):
    rng = random.Random(size)
    texts = [" ".join(words(rng, size)) for _ in range(100)]
    pairs = [
        (text, replace_random_words(rng, text, rng.randint(1, max(size // 10, 1))))
        for text in texts
    ]

    errors = np.array(
        [row.likeness for row in compare_fingerprints(spark, pairs, fingerprinter)]
    ) - [jaccard(*p) for p in pairs]

    assert abs(errors.mean()) < 0.015 and errors.std() < 0.06


def test_handles_edge_case_texts(spark):
    long_text = " ".join(words(random.Random(1), 200_000))
    equivalent_pairs = [
        (None, ""),
        ("", " \n"),
        ("a", "a"),
        ("a b c d e f", " a\tb c  d e\nf"),
        (long_text, long_text),
    ]
    different_pairs = [
        ("a", "b"),
        ("", "a"),
        ("a b", "b a"),
        (long_text, long_text[:100]),
    ]

    result = compare_fingerprints(spark, equivalent_pairs + different_pairs)

    assert all(
        row.one == row.other and row.likeness == 1
        for row in result[: len(equivalent_pairs)]
    )
    assert all(0 <= row.likeness < 0.05 for row in result[len(equivalent_pairs) :])
    assert {len(bytes.fromhex(row.one)) for row in result} == {128}
    assert compare_fingerprints(spark, []) == []
