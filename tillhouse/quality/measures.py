"""Reusable metrics for the validations. Counts default to 0 and are never null."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.functions.money import null_to_zero
from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.operators.shuffles import TASK_ROWS, repartition_by_keys
from tillhouse.operators.skew import find_hot_keys


def count_rows_per_key(table: DataFrame, key: str) -> DataFrame:
    """Return (key_value, row_count) for each value of `key`, including null.

    Infrequent keys are repartitioned to limit the number of keys per task. Hot keys are pre-aggregated
    before the shuffle. Detecting them eagerly scans the key column.
    """
    key_values = table.select(F.col(key).alias("key_value"))
    key_columns = ["key_value"]
    hot_keys = find_hot_keys(key_values, key_columns, TASK_ROWS)
    if hot_keys is None:
        subsets = [repartition_by_keys(key_values, key_columns)]
    else:
        subsets = [
            repartition_by_keys(
                anti_join(key_values, hot_keys, key_columns), key_columns
            ),
            semi_join(key_values, hot_keys, key_columns),
        ]
    return reduce(
        DataFrame.union,
        (
            subset.groupBy(key_columns).agg(F.count("*").alias("row_count"))
            for subset in subsets
        ),
    )


def measure_grain(table: DataFrame, key: str, **conditions: Column) -> DataFrame:
    """Return one row with `row_count`, `distinct_keys` (non-null) and `duplicate_keys` (keys on multiple rows).

    Rows matching each named condition are counted in the same pass.
    """
    key_counts = table.groupBy(key).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return key_counts.agg(
        _sum_or_zero("row_count").alias("row_count"),
        F.count(key).alias("distinct_keys"),
        F.count_if(F.col("row_count") > 1).alias("duplicate_keys"),
        *(_sum_or_zero(name).alias(name) for name in conditions),
    )


def measure_join_coverage(
    facts: DataFrame, dimension: DataFrame, key: str, blank: str | None = None
) -> DataFrame:
    """Return one row of metrics for a left join of facts to a dimension. Null keys never match.

    `joined_rows` is the join's row count, `unmatched_rows` counts facts with no dimension match, and
    `unmatched_rows_with_key` counts those whose key is neither null nor `blank`. The metrics are derived
    from per-key row counts, which avoids a join explosion when a key is frequent on both sides.
    """
    tagged_keys = facts.select(key, F.lit(True).alias("is_fact")).union(
        dimension.filter(F.isnotnull(key)).select(key, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(key).agg(
        F.count_if("is_fact").alias("facts"),
        F.count_if(~F.col("is_fact")).alias("partners"),
    )
    unmatched_count = F.when(key_counts.partners == 0, key_counts.facts)
    has_key = F.isnotnull(F.nullif(key, F.lit(blank)))
    return key_counts.agg(
        _sum_or_zero(key_counts.facts * F.greatest("partners", F.lit(1))).alias(
            "joined_rows"
        ),
        _sum_or_zero(unmatched_count).alias("unmatched_rows"),
        _sum_or_zero(F.when(has_key, unmatched_count)).alias("unmatched_rows_with_key"),
    )


def count_rows(table: DataFrame, name: str) -> DataFrame:
    """Return a single-row DataFrame with the row count in column `name`."""
    return table.agg(F.count("*").alias(name))


def combine_metrics(*metrics: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metrics
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def _sum_or_zero(counts: ColumnOrName) -> Column:
    return null_to_zero(F.sum(counts))
