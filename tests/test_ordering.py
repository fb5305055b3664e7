"""Tests for row numbering and running aggregates against plain Python, on the window and partitioned code paths."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support.costs import costs
from tests.support.tables import create_df, values
from tillhouse.operators import ordering
from tillhouse.sources.scratch import materialize

RUNNING_AGGREGATES = {"sum_before": (F.sum, "amount"), "max_before": (F.max, "amount")}


@pytest.fixture
def slicing(spark):
    """Return a session with AQE partition coalescing disabled, so small inputs span several partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


def reference_sequence_rows(rows):
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), lambda row: row[0]
    ):
        prior_amounts = []
        for position, row in enumerate(group, 1):
            yield (
                *row,
                position,
                sum(prior_amounts) if prior_amounts else None,
                max(prior_amounts, default=None),
            )
            prior_amounts += [] if row[2] is None else [row[2]]


@pytest.mark.parametrize("window_rows", [20, 10_000])
def test_number_rows_per_key_matches_brute_force(slicing, window_rows):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            tick,
            rng.choice([None, -2, 1, 5, 90]),
        )
        for tick in rng.sample(range(600), 600)
    ]
    numbered_df = ordering.number_rows_per_key(
        create_df(slicing, "key string, tick int, amount bigint", rows),
        ["key"],
        [F.desc("tick")],
        "position",
        {
            name: (aggregate, F.col(column))
            for name, (aggregate, column) in RUNNING_AGGREGATES.items()
        },
        window_rows,
    )
    actual = values(
        numbered_df, "key", "tick", "amount", "position", *RUNNING_AGGREGATES
    )
    assert sorted(actual, key=str) == sorted(reference_sequence_rows(rows), key=str)


def test_skewed_duplicate_rows_are_spread_across_partitions(slicing, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    duplicates_df = slicing.range(0, 6000, numPartitions=12).select(
        F.lit("a").alias("key"), F.lit(1).alias("x")
    )

    numbered_df = ordering.number_rows_per_key(
        duplicates_df, ["key"], ["x"], "position", window_rows=100
    )

    assert values(numbered_df, "position") == [(n,) for n in range(1, 6001)]
    assert (
        max(
            count
            for _, count in materialized_dfs[-1].groupBy("_slice").count().collect()
        )
        <= 1500
    )


def test_number_rows_globally_numbers_entire_table(slicing):
    numbered_df = ordering.number_rows_globally(
        slicing.range(500), [F.desc("id")], "position"
    )
    assert values(numbered_df) == [(n, 500 - n) for n in range(500)]


@pytest.mark.parametrize(
    "keys", [[], ["a"] * 90, [*"zé😀 A", "", *["m"] * 200, *map(str, range(60))] * 2]
)
def test_dense_ranks_are_consecutive_across_partitions_and_batches(slicing, keys):
    slicing.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    df = create_df(
        slicing, "key string, x int", [(key, x) for x, key in enumerate(keys)]
    )
    ranks = {key: rank for rank, key in enumerate(sorted(set(keys)), 1)}
    expected = sorted((key, x, ranks[key]) for x, key in enumerate(keys))
    assert values(ordering.dense_rank_globally(df, ["key", "x"], "place")) == expected


def test_aggregation_and_dense_rank_share_one_shuffle(slicing):
    df = slicing.range(2000).selectExpr("id % 500 * 3 AS key", "id div 1000 AS half")
    with costs(slicing) as metrics:
        ranked = values(
            ordering.dense_rank_globally(
                df, ["key", "half"], "place", F.count("*").alias("rows")
            )
        )
    assert ranked == [(3 * i, half, 2, i + 1) for i in range(500) for half in (0, 1)]
    assert 0 < metrics["shuffled_rows"] < 2100


def test_cumulative_counts_group_ties_and_sort_nulls_last(slicing):
    df = create_df(slicing, "x int", [(5,), (1,), (5,), (None,), (9,)])
    counts_df = ordering.compute_cumulative_counts(df, {"x": F.col("x")})
    expected = [(None, 1, 4), (1, 1, 0), (5, 2, 1), (9, 1, 3)]
    assert values(counts_df, "value", "rows_equal", "rows_below") == expected


def test_first_per_key_treats_null_as_a_key(spark):
    df = create_df(
        spark, "key string, x int", [(None, 2), (None, 1), ("a", 3), ("a", 3)]
    )
    assert values(ordering.first_per_key(df, ["key"], ["x"])) == [(None, 1), ("a", 3)]
