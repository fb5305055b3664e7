"""Repartitioning helpers that reduce shuffle size and keep task size constant as tables grow.

AQE only coalesces partitions, based on their compressed size. It therefore does not limit the number
of rows that one task has to sort or hold in a hash table.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join, anti_join, lookup_join
from tillhouse.operators.skew import find_hot_keys

TASK_ROWS = 250_000
# Minimum rows per task when adding partitions to use idle cores.
_MIN_TASK_ROWS = 10_000

_SEPARATOR, _NULL = "\x1f", "\x1e"


def estimate_partition_count(df: DataFrame, fan_out: int = 1) -> int:
    """Estimate the partition count needed for at most about `TASK_ROWS` rows per partition.

    Assumes each input row expands to `fan_out` rows. Eagerly counts `df`.
    """
    row_count = df.count() * fan_out
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / TASK_ROWS), min(cores, row_count // _MIN_TASK_ROWS), 1
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` so that a downstream window or aggregation needs no further shuffle."""
    return _shuffle_packed(
        df,
        keys,
        lambda packed_df: packed_df.repartition(estimate_partition_count(df), *keys),
    )


def repartition_and_split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Return the regular rows repartitioned by key, followed by the hot-key rows if there are any.

    Hot keys are too large for one task, so their rows are not repartitioned and should be reduced
    before they are shuffled. Eagerly scans the key columns.
    """
    hot_keys = find_hot_keys(df, keys, TASK_ROWS)
    if hot_keys is None:
        return [repartition_by_keys(df, keys)]
    return [
        repartition_by_keys(anti_join(df, hot_keys, keys), keys),
        semi_join(df, hot_keys, keys),
    ]


def gathered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` using the session's shuffle partition count, for data that is expensive to count."""
    return _shuffle_packed(df, keys, lambda packed_df: packed_df.repartition(*keys))


def semi_join_wide(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter like `semi_join`, optimized for wide rows where every column is needed."""
    # Use an inner join because the optimizer would push a semi-join below the packing projection.
    keys_df = other_df.select(*keys).distinct()
    return _shuffle_packed(
        df, keys, lambda packed_df: lookup_join(packed_df, keys_df, *keys, how="inner")
    )


def _shuffle_packed(
    df: DataFrame, keys: Sequence[str], shuffle_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the non-key string columns into one, apply `shuffle_fn`, and unpack them.

    Each shuffled string adds an offset and padding, which compress worse than a short string itself.
    Rows whose strings would not round-trip exactly use an array instead of a delimited string.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keys
    ]
    if len(string_cols) < 2:
        return shuffle_fn(df)
    packed_strings = F.concat_ws(
        _SEPARATOR, *(F.coalesce(name, F.lit(_NULL)) for name in string_cols)
    )
    content = F.concat_ws(" ", *string_cols)
    is_packable = (
        F.is_valid_utf8(content)
        & ~content.contains(_SEPARATOR)
        & ~content.contains(_NULL)
    )
    packed_df = df.withColumn("_plain", is_packable).select(
        *(name for name in df.columns if name not in string_cols),
        F.when(~F.col("_plain"), F.array(*string_cols)).alias("_apart"),
        F.when(F.col("_plain"), packed_strings).alias("_joined"),
    )
    shuffled_df = shuffle_fn(packed_df).withColumn(
        "_parts", F.split("_joined", _SEPARATOR)
    )
    unpacked_cols = {
        name: F.coalesce(
            F.col("_apart")[index], F.nullif(F.col("_parts")[index], F.lit(_NULL))
        ).alias(name)
        for index, name in enumerate(string_cols)
    }
    return shuffled_df.select(*(unpacked_cols.get(name, name) for name in df.columns))
