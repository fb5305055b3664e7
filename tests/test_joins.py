"""Test join correctness and skew handling for hot keys."""

import random

from pyspark.sql import functions as F

from tests.support.plans import get_plan_text
from tests.support.tables import create_df, values
from tillhouse.operators.joins import semi_join, anti_join, lookup_join
from tillhouse.operators.skew import find_hot_keys, salted_join


def test_joins_are_null_safe(spark):
    fact_df = create_df(
        spark, "key string, x int", [(None, 1), ("", 2), ("a", 3), ("a", 3)]
    )
    dim_df = create_df(spark, "key string, y int", [(None, 7), ("a", 8)])
    expected = [(None, 1, 7), ("", 2, None), ("a", 3, 8), ("a", 3, 8)]
    assert values(lookup_join(fact_df, dim_df, "key")) == expected
    assert values(semi_join(fact_df, dim_df, ["key"]), "x") == [(1,), (3,), (3,)]
    assert values(anti_join(fact_df, dim_df, ["key"]), "x") == [(2,)]


def test_aqe_splits_skewed_partitions_for_lookup_join_but_not_plain_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    fact_df = session.range(0, 120_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    counts_df = fact_df.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        result_df = joined_df.agg(F.max("payload"), F.sum("count"))
        result_df.collect()
        return "skew=true" in get_plan_text(result_df)

    assert uses_skew_join(lookup_join(fact_df, counts_df, "key"))
    assert not uses_skew_join(fact_df.join(counts_df, "key", "left"))


def test_find_hot_keys_returns_only_keys_above_limit(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, NULL, id % 500) AS key")
    ((key, estimated_count),) = find_hot_keys(df, ["key"], limit=5_000).collect()
    assert key is None and 20_000 < estimated_count < 40_000
    assert find_hot_keys(df, ["key"], limit=80_000) is None


def test_salted_join_returns_each_matching_pair_once(spark):
    rng = random.Random(5)
    left, right = (
        [(rng.choice([0, 0, 1, rng.randrange(30)]), n) for n in range(120)]
        for _ in "ab"
    )
    joined_df = salted_join(
        create_df(spark, "key int, a int", left),
        create_df(spark, "key int, b int", right),
        ["key"],
        8,
    )
    assert values(joined_df) == sorted(
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    )
