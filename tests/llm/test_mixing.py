"""Tests that temperature weights meet their targets and that samples follow those weights."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import sort_rows, prose, split, make_docs_with_conflicting_columns
from tests.support.tables import create_df
from tillhouse.llm.mixing import TemperatureWeighting, mix_sources

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def test_exponent_meets_target_entropy_subject_to_epoch_limit():
    weighting = TemperatureWeighting(np.array([100, 2000, 50_000]), np.array([3, 2, 1]))
    token_budget = 54_300

    assert weighting.entropy(
        weighting.exponent(0.8, 1000, token_budget)
    ) == pytest.approx(0.8)
    assert weighting.most_epochs(
        weighting.exponent(0.8, 4, token_budget), token_budget
    ) == pytest.approx(4)
    assert weighting.exponent(0.01, 4, token_budget) == 1
    with pytest.raises(ValueError, match="epochs"):
        weighting.exponent(0.8, 4, 5 * token_budget)


def test_sampling_follows_weights_evenly_and_deterministically(spark):
    rng = random.Random(11)
    sources = ["web"] * 600 + ["books"] * 100 + [None] * 60
    rows = [
        (doc_id, prose(rng, rng.randint(10, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, prose(rng, 20), "books"), (900, None, "web"), (901, " ", "blank")]
    tokens_per_source = Counter()
    for _, text, source in rows:
        tokens_per_source[source] += len(split(text))
    docs = create_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows)

    sampled_rows = mix_sources(docs, block_tokens=100).collect()

    weights = {row.source: row.source_weight for row in sampled_rows}
    assert weights.keys() == {"web", "books", None}
    assert -sum(
        weight * math.log(weight, 3) for weight in weights.values()
    ) == pytest.approx(0.95)
    for source, weight in weights.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        for fraction in (0.3, 1):
            num_tokens = sum(
                len(split(row.text)) for row in source_rows if row.progress < fraction
            )
            assert num_tokens == pytest.approx(
                fraction * weight * tokens_per_source.total(), abs=30
            )
        samples_per_doc = Counter(row.doc_id for row in source_rows)
        sample_counts = {
            samples_per_doc[doc_id]
            for doc_id, text, doc_source in rows
            if doc_source == source and split(text)
        }
        assert max(sample_counts) - min(sample_counts) == 1 and len(
            {(row.doc_id, row.epoch) for row in source_rows}
        ) == len(source_rows)
    assert sort_rows(
        mix_sources(docs.repartition(5), block_tokens=100).collect()
    ) == sort_rows(sampled_rows)


def test_single_source_is_sampled_once_including_duplicates_and_long_texts(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (2, "word " * 200_000, "s")]
    sampled_rows = (
        mix_sources(create_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows))
        .select("doc_id", "text", "source")
        .collect()
    )
    assert sort_rows(sampled_rows) == rows


def test_handles_empty_input_and_extra_columns(spark):
    row = (
        mix_sources(
            make_docs_with_conflicting_columns(spark, "source", "block", "epoch")
        )
        .filter("doc_id = 1")
        .first()
    )
    assert (row.block, row["odd.name"], row.epoch) == ("block", [1], 0)
    assert mix_sources(create_df(spark, SOURCE_DOCUMENTS_SCHEMA, [])).isEmpty()
