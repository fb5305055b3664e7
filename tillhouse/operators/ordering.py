"""Top-N selection, row numbering and running aggregates that avoid sorting a large group in one task.

A group that is too large for a single window is range-partitioned into slices. Each slice receives
the aggregates of all preceding slices as an offset, and then evaluates its own window.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.operators.shuffles import repartition_by_keys
from tillhouse.operators.skew import find_hot_keys
from tillhouse.sources.scratch import materialize

# Output column -> (F.sum, F.min or F.max, the value to aggregate over the preceding rows).
PrecedingAggregates = Mapping[str, tuple[Callable[[str], Column], Column]]

MAX_WINDOW_ROWS = 100_000


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first `count` rows for each key, numbered from 1.

    Spark also applies this limit before the shuffle, so a hot key shuffles only `count` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(row_number_col, row_number).filter(
        F.col(row_number_col) <= count
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, keys, order, 1, "_position").drop("_position")


def number_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    row_number_col: str,
    preceding_aggs: PrecedingAggregates | None = None,
    window_rows: int = MAX_WINDOW_ROWS,
    wide: bool = False,
) -> DataFrame:
    """Number the rows of each key from 1, and compute aggregates over the preceding rows.

    Hot keys, with more than about `window_rows` rows, are split into slices. Detecting them eagerly scans
    the key columns. Set `wide` for rows that are expensive to sort, to apply `repartition_by_keys` first.
    """
    preceding_aggs = preceding_aggs or {}
    hot_keys = find_hot_keys(df, keys, window_rows)
    regular_df = df if hot_keys is None else anti_join(df, hot_keys, keys)
    numbered_df = _number_rows_with_window(
        repartition_by_keys(regular_df, keys) if wide else regular_df,
        keys,
        order,
        row_number_col,
        preceding_aggs,
    )
    if hot_keys is None:
        return numbered_df
    numbered_hot_df = number_rows_in_slices(
        semi_join(df, hot_keys, keys), keys, order, row_number_col, preceding_aggs
    )
    return numbered_df.unionByName(numbered_hot_df)


def number_rows_globally(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    row_number_col: str,
    preceding_aggs: PrecedingAggregates | None = None,
) -> DataFrame:
    """Number rows like `number_rows_per_key`, treating the whole table as one group."""
    single_group_df = df.withColumn("_all", F.lit(0))
    return number_rows_in_slices(
        single_group_df, ["_all"], order, row_number_col, preceding_aggs or {}
    ).drop("_all")


def number_rows_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    row_number_col: str,
    preceding_aggs: PrecedingAggregates,
) -> DataFrame:
    """Number rows like `number_rows_per_key`, for groups that are known to be large."""
    aggregates = {row_number_col: (F.sum, F.lit(1).cast("bigint")), **preceding_aggs}
    # The source partition ID breaks ties, so large runs of duplicate rows are split too.
    # Materialize the slices because range boundaries are not deterministic across evaluations.
    sliced_df = materialize(
        _with_aggregate_inputs(df, aggregates)
        .withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(*keys, *order, "_slice")
        .withColumn("_slice", F.spark_partition_id())
    )
    subtotals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    )
    offsets_df = _aggregate_preceding_rows(
        subtotals_df, Window.partitionBy(*keys).orderBy("_slice"), aggregates
    )
    with_offsets_df = sliced_df.unionByName(
        offsets_df.withColumn("_carry", F.lit(True)), allowMissingColumns=True
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(F.desc("_carry"), *order)
    return (
        _aggregate_preceding_rows(with_offsets_df, slice_window, aggregates)
        .filter(F.isnull("_carry"))
        .withColumn(row_number_col, F.coalesce(row_number_col, F.lit(0)) + 1)
        .drop("_slice", "_carry")
    )


def dense_rank_globally(
    df: DataFrame, keys: Sequence[str], rank_col: str, *aggregates: Column
) -> DataFrame:
    """Add a global dense rank, starting at 1, ordered by the first key, which must be non-null.

    The rows are shuffled once and materialized eagerly; ranking the distinct values separately would need
    a second shuffle to join them back. The remaining keys let a frequent value span several slices.
    With `aggregates`, the same shuffle reduces the data to one row per combination of keys.
    """
    rank_key = keys[0]
    partitioned_df = df.repartitionByRange(*keys)
    sorted_df = (
        partitioned_df.groupBy(*keys).agg(*aggregates) if aggregates else partitioned_df
    ).sortWithinPartitions(*keys)
    sliced_df = materialize(
        _with_run_numbers(sorted_df, rank_key, rank_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    distinct_counts_df = sliced_df.groupBy("_slice").agg(
        F.max(rank_col).alias("_values")
    )
    boundary_rows_df = sliced_df.join(F.broadcast(distinct_counts_df), "_slice").filter(
        F.col(rank_col).isin(1, F.col("_values"))
    )
    slice_bounds_df = boundary_rows_df.groupBy("_slice", "_values").agg(
        F.collect_set(rank_key).alias("_ends")
    )
    slice_window = Window.orderBy("_slice")
    overlaps_previous = F.array_min("_ends") == F.lag(F.array_max("_ends")).over(
        slice_window
    )
    rank_offset = (
        F.sum("_values").over(slice_window)
        - F.col("_values")
        - F.count_if("_continued").over(slice_window)
    )
    offsets_df = materialize(
        slice_bounds_df.withColumn("_continued", overlaps_previous).select(
            "_slice", rank_offset.alias("_before")
        )
    )
    with_offsets_df = sliced_df.join(F.broadcast(offsets_df), "_slice")
    return with_offsets_df.withColumn(
        rank_col, F.col(rank_col) + F.col("_before")
    ).drop("_slice", "_before")


def compute_cumulative_counts(
    df: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Count the rows equal to and below each distinct value of each measure.

    Nulls sort last. The result has `measure`, `value`, `rows_equal` and `rows_below`, from which
    exact ranks and quantiles can be derived. Ties are aggregated before sorting.
    """
    measure_structs = (
        F.struct(F.lit(name).alias("measure"), value.alias("value"))
        for name, value in measures.items()
    )
    frequencies_df = (
        df.select(F.inline(F.array(*measure_structs)))
        .groupBy("measure", "value")
        .agg(F.count("*").alias("rows_equal"))
    )
    preceding_aggs = {"rows_below": (F.sum, F.col("rows_equal"))}
    cumulative_df = number_rows_in_slices(
        frequencies_df, ["measure"], [F.asc_nulls_last("value")], "_n", preceding_aggs
    )
    return cumulative_df.drop("_n").fillna({"rows_below": 0})


def _number_rows_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    row_number_col: str,
    preceding_aggs: PrecedingAggregates,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    numbered_df = df.withColumn(
        row_number_col, F.row_number().over(window).cast("bigint")
    )
    return _aggregate_preceding_rows(
        _with_aggregate_inputs(numbered_df, preceding_aggs), window, preceding_aggs
    )


def _with_run_numbers(df: DataFrame, key: str, run_number_col: str) -> DataFrame:
    """Number runs of equal keys in each partition from 1, avoiding the extra shuffle of a window."""

    def number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_key, run_count = None, 0
        for batch in filter(len, batches):
            values = batch[key]
            starts_new_run = pa.array(
                [previous_key is None or not previous_key.equals(values[0])]
            )
            run_starts = pa.concat_arrays(
                [starts_new_run, pc.not_equal(values[1:], values[:-1])]
            )
            run_numbers = pc.cumulative_sum(run_starts.cast("int64"), start=run_count)
            previous_key = values[-1]
            run_count = run_numbers[-1].as_py()
            yield batch.append_column(run_number_col, run_numbers)

    return df.mapInArrow(
        number_runs, df.withColumn(run_number_col, F.lit(None).cast("bigint")).schema
    )


def _with_aggregate_inputs(df: DataFrame, aggregates: PrecedingAggregates) -> DataFrame:
    return df.withColumns({name: value for name, (_, value) in aggregates.items()})


def _aggregate_preceding_rows(
    df: DataFrame, window: WindowSpec, aggregates: PrecedingAggregates
) -> DataFrame:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
