"""Tests for the pipeline on a corpus with injected defects, and for the digests reported by the jobs."""

import hashlib
import os
import random
import subprocess
import sys

from pyspark import cloudpickle

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, replace_random_words, prose, write_tables
from tests.support.tables import values
from tillhouse.llm import queries, suffix_dedup
from tillhouse.llm.tasks import store

CORPUS_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string, source string, n_chars bigint, keep string, doc string, kept_text int"
LABELS = "doc_id bigint, toxic int"
ITEMS = "item_id bigint, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(13)

    def make_clean_text(num_words: int = 200) -> str:
        return " ".join(
            f"{word} of" if rng.random() < 0.2 else word
            for word in prose(rng, num_words).split()
        )

    passage = make_clean_text(60)
    benchmark_text = make_clean_text(20)
    texts = {doc_id: make_clean_text() for doc_id in range(40)} | {
        40: make_clean_text(30_000),
        None: make_clean_text(),
    }
    # The abusive terms are made up for this test.
    abusive = {
        doc_id: f"{make_clean_text(50)} snorgle {make_clean_text(50)} snorgle, grumbleflop."
        for doc_id in range(50, 58)
    }
    low_quality = {
        doc_id: make_clean_text().replace(" ", "$$$ ") for doc_id in range(60, 70)
    }
    low_quality |= {doc_id: f"buy{doc_id} " * 200 for doc_id in range(70, 80)} | {
        80: None,
        81: "",
    }
    texts |= (
        abusive
        | low_quality
        | {90: texts[0], 91: replace_random_words(rng, texts[1], 1)}
    )
    texts |= {
        92: f"{make_clean_text()}\n{passage}",
        93: f"{(unique_prefix := make_clean_text())} {passage}",
        94: passage,
        95: f"{make_clean_text()} {benchmark_text}",
    }
    rows = [
        (
            doc_id,
            text,
            None,
            "web" if doc_id and doc_id % 4 else None,
            None,
            "k",
            "d",
            7,
        )
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in abusive)) for doc_id in texts]
    corpus_dir = write_tables(
        spark,
        tmp_path,
        documents=(CORPUS_SCHEMA, rows + rows[:3]),
        labels=(LABELS, labels),
        benchmark=(ITEMS, [(1, benchmark_text)]),
    )
    *filter_stages, (_, mix) = corpus_pipeline.STAGES

    docs = original_docs = queries.read_table(spark, corpus_dir, "documents")
    remaining_ids = set(texts)
    for (_, stage), removed_ids in zip(
        filter_stages, [{*abusive, *low_quality}, {90, 91}, {94}, {95}], strict=True
    ):
        docs, remaining_ids = (
            store(stage(spark, docs, corpus_dir)),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == original_docs.dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids

    assert docs.count() == len(remaining_ids)
    texts[93] = f"{unique_prefix} "
    mixed_rows = mix(spark, docs, corpus_dir).collect()
    assert {row.source for row in mixed_rows} == {"web", None}
    for row in docs.collect() + mixed_rows:
        assert (row.text, row.n_chars, *row[5:8]) == (
            texts[row.doc_id],
            len(row.text),
            "k",
            "d",
            7,
        )


def test_empty_corpus_produces_empty_mixture(spark, tmp_path):
    corpus_dir = write_tables(
        spark,
        tmp_path,
        documents=(CORPUS_SCHEMA, []),
        labels=(LABELS, []),
        benchmark=(ITEMS, []),
    )
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()


def test_jobs_report_expected_counts_and_digests(spark, tmp_path):
    shared_passage = " ".join(f"w{i}" for i in range(35))
    rows = [(1, f"\ta\n b {shared_passage}\nc"), (2, f"{shared_passage} é"), (3, None)]
    benchmark_items = [(9, "W3, w4!"), (10, "w4 w5")]
    corpus_dir = write_tables(
        spark,
        tmp_path,
        documents=(DOCUMENTS_SCHEMA, rows),
        benchmark=(ITEMS, benchmark_items),
    )
    passage_length = len(shared_passage)

    assert values(queries.suffix_array_dedup(spark, corpus_dir)) == [
        (1, passage_length + 8, 0, 0, sha256(rows[0][1])),
        (2, passage_length + 3, passage_length, 1, sha256(" é")),
        (3, 0, 0, 0, sha256("")),
    ]
    assert values(queries.substring_dedup(spark, corpus_dir)) == [
        (1, 38, 35, sha256("a b c")),
        (2, 36, 35, sha256("é")),
        (3, 0, 0, sha256("")),
    ]
    assert values(queries.benchmark_decontamination(spark, corpus_dir)) == [
        (1, 38, 3, 2, sha256("10,9"), True),
        (2, 36, 3, 2, sha256("10,9"), True),
        (3, 0, 0, 0, sha256(""), False),
    ]


def test_task_code_unpickles_without_library_installed(tmp_path):
    load_script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)"
    pickled_task = cloudpickle.dumps(suffix_dedup.remove_repeated_bytes)
    environment = {**os.environ, "PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_task,
        cwd=tmp_path,
        env=environment,
        check=True,
    )
