"""Tests that shuffles preserve data and keep partition sizes bounded as tables grow."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support.costs import costs
from tests.support.tables import create_df, make_order_line, shop, values
from tillhouse.operators import shuffles
from tillhouse.quality import measures


@pytest.fixture
def small_tasks(monkeypatch):
    for module in (shuffles, measures):
        monkeypatch.setattr(module, "TASK_ROWS", 100)


def max_rows_per_task(df) -> int:
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids)))


@pytest.mark.parametrize("count", [400, 1600])
def test_line_numbering_and_key_counts_keep_partition_size_bounded(
    spark, small_tasks, count
):
    lines_df = shop(
        spark, shopify_orders=[make_order_line(f"#{i // 2}") for i in range(count)]
    )["fct_order_items"]
    assert max_rows_per_task(lines_df) < 160
    assert (
        max_rows_per_task(measures.count_rows_per_key(lines_df, "order_item_key")) < 160
    )


def test_counts_hot_rare_and_null_keys(spark, small_tasks):
    keys_df = create_df(
        spark, "key string", [(None,)] * 500 + [("a",)] * 400 + [("b",), ("b",), ("c",)]
    )
    assert values(measures.count_rows_per_key(keys_df, "key")) == [
        (None, 500),
        ("a", 400),
        ("b", 2),
        ("c", 1),
    ]


def test_shuffle_preserves_arbitrary_strings(spark):
    # Synthetic data: control characters, invalid UTF-8, and bytes that are valid UTF-8 only when concatenated.
    byte_strings = [
        None,
        b"",
        b" a ",
        b"\x1f",
        b"\x1e",
        b"a\x1fb",
        b"\x00",
        b"\xff",
        b"\xc3",
        b"\xa9",
        "é😀\n".encode(),
    ]
    rows = [
        (key, first, second)
        for key in (None, 1)
        for first in byte_strings
        for second in byte_strings
    ]
    binary_df = create_df(spark, "key int, a binary, b binary", rows)
    string_df = binary_df.selectExpr("key", "string(a)", "string(b)")
    for shuffled_df in (
        shuffles.repartition_by_keys(string_df, ["key"]),
        shuffles.semi_join_wide(string_df, string_df, ["key"]),
    ):
        assert shuffled_df.dtypes == string_df.dtypes
        assert values(
            shuffled_df.selectExpr("key", "binary(a)", "binary(b)")
        ) == values(binary_df)


def test_packing_short_string_columns_reduces_shuffle_bytes(spark):
    rng = random.Random(1)
    words = [None, "", "US", "paid", "partially_refunded", "Standard shipping"]
    schema = ", ".join(["key int", *(f"text{i} string" for i in range(20))])
    df = create_df(
        spark, schema, [(key, *rng.choices(words, k=20)) for key in range(3000)]
    ).coalesce(1)
    with costs(spark) as baseline_metrics:
        df.repartition(2, "key").collect()
    with costs(spark) as packed_metrics:
        shuffles.repartition_by_keys(df, ["key"]).collect()
    assert (
        0 < packed_metrics["shuffled_bytes"] < 0.7 * baseline_metrics["shuffled_bytes"]
    )
