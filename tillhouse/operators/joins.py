"""Skew-tolerant joins that avoid sending a hot key to a single task.

Adaptive query execution (AQE) splits a skewed join partition, but only if both sides read directly
from a shuffle and no downstream operator depends on the join's partitioning. A plain join to a table
that was just aggregated by the same key meets neither condition. Null-safe equality partitions by a
different expression, so these joins always meet both. None of them forces a broadcast: Spark chooses
one when a side is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, dimension_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join to a dimension with few rows per key, using null-safe equality, and add its non-key columns."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return df.join(dimension_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in `other_df`."""
    return lookup_join(df, other_df.select(*keys).distinct(), *keys, how="left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not exist in `other_df`."""
    return lookup_join(df, other_df.select(*keys).distinct(), *keys, how="left_anti")
