"""Tests for the label model against known accuracies, and the quality classifier against held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_SCHEMA, prose, make_docs_with_conflicting_columns
from tests.support.tables import create_df
from tillhouse.llm.quality import (
    classify_quality,
    drop_low_quality,
    mine_abusive_terms,
    train_quality_classifier,
)
from tillhouse.llm.queries import read_table
from tillhouse.llm.weak_labels import LabelModel


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.6, 0.95])
    accuracy_on_bad = np.array([0.5, 0.9, 0.7, 0.6, 0.8])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_predictions_agree_with_held_out_labels(spark, large_source):
    docs, labels = (
        read_table(spark, large_source, name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    classifier = train_quality_classifier(
        docs, mine_abusive_terms(docs, labels.where(~is_held_out))
    )

    predictions = (
        classify_quality(docs, classifier)
        .join(labels.where(is_held_out), "doc_id")
        .drop("text")
        .toPandas()
    )

    assert (
        predictions.eval("prose_score >= 0.5 and variety_score >= 0.5")
        == predictions.quality
    ).mean() > 0.97
    assert predictions.query("quality == 1 and toxic == 0").keep.mean() > 0.98
    assert predictions.query("quality == 0").keep.mean() < 0.1
    assert predictions.query("toxic == 1").keep.mean() < 0.25


def test_rejects_only_null_and_wordless_texts_in_clean_corpus(spark):
    rng = random.Random(10)
    clean_texts = [
        prose(rng, size).replace(" ", " a ", size // 4) for size in [*[60] * 40, 50_000]
    ]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (None, text)
            for text in [*clean_texts, clean_texts[0], "Yes.", None, "", " ?! "]
        ],
    )

    result = classify_quality(docs, train_quality_classifier(docs)).collect()

    assert len(result) == len(clean_texts) + 5
    assert {row.text: row.prose_score for row in result if not row.keep} == {
        None: 0,
        "": 0,
        " ?! ": 0,
    }


def test_mines_only_terms_specific_to_toxic_texts(spark):
    # The abusive term is made up for this test.
    rows = [
        (n, f"you are a {'Snorgle' if n < 5 else 'friend'}, number{n}")
        for n in range(10)
    ]
    rows += [(n, "copied often") for n in range(10, 20)] + [(None, "lost"), (3, None)]
    labels = [(n, int(n < 5 or n >= 10)) for n in range(20)] + [
        (0, 0),
        (6, None),
        (None, 1),
    ]

    terms = mine_abusive_terms(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        create_df(spark, "doc_id bigint, toxic int", labels),
    )

    assert terms == ["snorgle"]


def test_handles_empty_input_and_extra_columns(spark):
    empty_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    docs = make_docs_with_conflicting_columns(spark, "keep", "votes", "doc")
    classifier = train_quality_classifier(empty_df)

    row = classify_quality(docs, classifier).where("doc_id = 1").first()

    assert (row.keep, row.votes, row["odd.name"]) == (True, "votes", [1])
    assert drop_low_quality(docs, classifier).collect() == docs.collect()
    assert classify_quality(empty_df, classifier).isEmpty()
