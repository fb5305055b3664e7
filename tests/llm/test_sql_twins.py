"""Tests that jobs expressible in SQL match their reference queries on a full corpus and an edge-case corpus."""

from pathlib import Path

import duckdb
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_overlapping_documents,
    write_tables,
)
from tests.support.twins import assert_same_rows
from tillhouse.llm import queries
from tillhouse.sql_twins import render_query


@pytest.fixture(scope="module")
def awkward_corpus(spark, tmp_path_factory) -> str:
    docs = generate_overlapping_documents(seed=21)
    leaked_text = docs[3][1][:300]
    benchmark_items = [
        (9, leaked_text),
        (10, leaked_text.upper()),
        (9, leaked_text),
        (None, docs[8][1]),
        (2, "LA, la!"),
        (3, None),
        (4, "?"),
    ]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, docs),
        "benchmark": ("item_id bigint, text string", benchmark_items),
    }
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), **tables)


@pytest.mark.parametrize("source", ["awkward_corpus", "sample_source"])
@pytest.mark.parametrize(
    "job",
    [
        queries.suffix_array_dedup,
        queries.substring_dedup,
        queries.benchmark_decontamination,
    ],
)
def test_job_matches_reference_sql(request, spark, job, source):
    corpus_dir = request.getfixturevalue(source)
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for table in ("documents", "benchmark"):
            path = Path(corpus_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        expected = connection.sql(render_query(job.__name__)).to_arrow_table()

    assert_same_rows(job(spark, corpus_dir), expected)
