"""Tests for the distributed Katz model against a reference whose probabilities are verified to sum to one."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_overlapping_documents,
    prose,
    split,
    make_docs_with_conflicting_columns,
    write_tables,
)
from tests.support.tables import create_df
from tillhouse.llm.language_model import KatzModel, score_texts, train_katz
from tillhouse.llm.queries import language_model_scores


def tokens(text):
    return ["<begin>", *(word.encode().lower() for word in split(text)), "<end>"]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for sequence in map(tokens, texts):
            for end in range(1, len(sequence)):
                for start in range(max(end - order + 1, 0), end + 1):
                    self.after[tuple(sequence[start:end])][sequence[end]] += 1
        self.frequencies = Counter(
            (len(context), count)
            for context, counts in self.after.items()
            for count in counts.values()
        )
        self._weights = {}

    def kept(self, context, count):
        count_of_counts = [
            self.frequencies[len(context), frequency] for frequency in range(7)
        ]
        if count > 5:
            return count
        if count_of_counts[1] and 6 * count_of_counts[6] != count_of_counts[1]:
            cutoff_correction = 6 * count_of_counts[6] / count_of_counts[1]
            discount_ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / count_of_counts[count]
                / count
                - cutoff_correction
            ) / (1 - cutoff_correction)
            if 0 < discount_ratio < 1:
                return count * discount_ratio
        return count - 0.5

    def probability(self, word, context):
        counts = self.after.get(context)
        if not counts:
            return self.probability(word, context[1:])
        if context not in self._weights:
            discounted_total = sum(
                self.kept(context, count) for count in counts.values()
            )
            total = counts.total() + (discounted_total == counts.total())
            lower_order_mass = (
                sum(self.probability(seen_word, context[1:]) for seen_word in counts)
                if context
                else 0
            )
            self._weights[context] = total, (1 - discounted_total / total) / (
                1 - lower_order_mass
            )
        total, backoff = self._weights[context]
        if word in counts:
            return self.kept(context, counts[word]) / total
        return backoff * self.probability(word, context[1:]) if context else backoff

    def score(self, text):
        text = tokens(text)
        contexts = (
            tuple(text[max(end - self.order + 1, 0) : end])
            for end in range(1, len(text))
        )
        return sum(
            math.log10(self.probability(*pair)) for pair in zip(text[1:], contexts)
        )


def test_reference_probabilities_sum_to_one_for_all_context_types():
    model = ReferenceKatzModel(
        [text for _, text in generate_overlapping_documents(seed=6)], order=3
    )
    for context in [
        *random.Random(0).sample(list(model.after), 20),
        (),
        (b"la", b"la"),
        (b"?", b"la"),
    ]:
        total = sum(
            model.probability(word, context) for word in [*model.after[()], b"unknown"]
        )
        assert total == pytest.approx(1, abs=1e-9)


def test_reloaded_trigram_model_matches_reference_scores(spark, tmp_path):
    training_rows = generate_overlapping_documents(seed=6)
    rows = training_rows + [
        (1000 + n, prose(random.Random(n), 80) + " Zyx ÉCOLE la la") for n in range(10)
    ]
    reference_model = ReferenceKatzModel([text for _, text in training_rows], order=3)

    train_katz(
        create_df(spark, DOCUMENTS_SCHEMA, training_rows), order=3, block_bytes=10_000
    ).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr("text", "text AS copy")
    result = score_texts(docs, model, block_bytes=25_000).collect()

    assert len(result) == len(rows)
    assert [row.score for row in result] == pytest.approx(
        [reference_model.score(row.copy) for row in result], rel=1e-9
    )


def test_job_excludes_held_out_documents_from_training(spark, tmp_path):
    rows = [*dict(generate_overlapping_documents(seed=7)).items()]
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    reference_model = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], order=2
    )
    unigram_counts = reference_model.after[()]

    result = language_model_scores(
        spark, write_tables(spark, tmp_path, documents=(DOCUMENTS_SCHEMA, rows))
    ).collect()

    assert len(result) == len(rows)
    for row in result:
        text = dict(rows)[row.doc_id]
        token_counts = [unigram_counts[token] for token in tokens(text)[1:]]
        unigram_score = sum(
            math.log10(
                (c + 0.5) / (unigram_counts.total() + 0.5 * (len(unigram_counts) + 1))
            )
            for c in token_counts
        )
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            unigram_counts.total(),
        )
        assert row[5:] == pytest.approx(
            (unigram_score, reference_model.score(text)), rel=1e-9
        )


def test_handles_empty_input_and_extra_columns(spark):
    empty_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    model = train_katz(empty_df)

    row = (
        score_texts(make_docs_with_conflicting_columns(spark, "tokens", "score"), model)
        .filter("doc_id = 1")
        .first()
    )

    assert (row.tokens, row["odd.name"], row.n_tokens, row.n_known, row.score) == (
        "tokens",
        [1],
        4,
        0,
        0,
    )
    assert score_texts(empty_df, model).isEmpty()
