"""Tests for table storage: atomic replacement, upserts and compaction."""

import random
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.tables import create_df, values
from tillhouse.sources import files
from tillhouse.sources.records import add_record
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import RowCountMismatch, Table

SCHEMA = "key string, x int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    seeded_table = Table(spark, str(tmp_path / "table"), max_change_sets=3)
    seeded_table.replace(
        create_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4)]),
        stamp="first",
    )
    return seeded_table


def test_replace_overwrites_all_rows_without_affecting_existing_readers(spark, table):
    snapshot_df = table.read()
    table.replace(create_df(spark, SCHEMA, [("z", 9)]))
    assert values(table.read()) == [("z", 9)]
    assert table.stamp() is None
    assert snapshot_df.count() == 4
    assert len(table.unused_folders()) == 1


def test_partial_write_is_not_committed(spark, table):
    original_rows = values(table.read())
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "string(id) AS key", "int(if(id = 99, raise_error('lost'), id)) AS x"
    )
    for write in (table.replace, lambda df: table.upsert(df, ["key"])):
        with pytest.raises((PySparkException, Py4JJavaError)):
            write(failing_df)
    assert (values(table.read()), table.stamp()) == (original_rows, "first")


def test_row_count_mismatch_prevents_commit(spark, table):
    with pytest.raises(RowCountMismatch):
        table.replace(create_df(spark, SCHEMA, [("z", 9)]), expected_rows=2)
    assert table.read().count() == 4


def test_read_fails_without_version_record(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "rows-unfinished"))
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_upsert_replaces_matching_rows_without_rewriting_base_files(spark, table):
    base_files = set(table.read().inputFiles())
    changes_df = create_df(
        spark,
        f"{SCHEMA}, note string",
        [("a", 5, "new"), (None, 6, None), ("c", 7, None)],
    )
    table.upsert(changes_df, ["key"])
    assert values(table.read()) == [
        (None, 6, None),
        ("a", 5, "new"),
        ("b", 3, None),
        ("c", 7, None),
    ]
    assert values(table.last_change()) == values(changes_df)
    assert base_files <= set(table.read().inputFiles())
    with pytest.raises(ValueError, match="keyed by"):
        table.upsert(changes_df, ["x"])


@pytest.mark.parametrize("base_rows", [0, 30_000])
def test_repeated_upserts_compact_and_keep_latest_value_per_key(
    spark, table, base_rows
):
    rng = random.Random(2)
    table.replace(
        spark.range(base_rows).selectExpr("string(id) AS key", "int(id) AS x")
    )
    base, expected = table.version().base, {str(n): n for n in range(base_rows)}
    for _ in range(7):
        changes = {str(rng.randrange(12)): rng.randrange(-3, 9) for _ in range(5)}
        table.upsert(
            create_df(spark, SCHEMA, [*changes.items()]).coalesce(1),
            ["key"],
            F.col("x") < 0,
        )
        expected |= changes

    assert len(table.version().change_sets) <= 3
    assert (table.version().base == base) == (base_rows > 0)
    assert values(table.read(with_removed=True)) == sorted(expected.items())
    assert values(table.read()) == sorted(
        (key, x) for key, x in expected.items() if x >= 0
    )


def test_compaction_preserves_appended_rows(spark, table):
    for _ in range(5):
        table.append(create_df(spark, SCHEMA, [("b", 3)]))
    assert values(table.read().filter("key = 'b'")) == [("b", 3)] * 6
    assert table.last_change().count() == 1


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    add_record(spark, str(tmp_path), {"number": 1})
    with pytest.raises(FileExistsError):
        add_record(spark, str(tmp_path), {"number": 1})


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("one")
    original_fingerprint = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "a").write_text("other")
    assert files.fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_uri = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    checkpoint_dir = Path(checkpoint_uri.removeprefix("file:"))
    assert all(
        checkpoint_dir in Path(file.removeprefix("file:")).parents
        for file in materialized_df.inputFiles()
    )
    assert values(materialized_df) == [(0,), (1,), (2,)]
