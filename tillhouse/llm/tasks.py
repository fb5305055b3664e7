"""Helpers to run NumPy and Arrow code over a DataFrame in bounded memory and checkpoint the results."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm import arrays
from tillhouse.sources.scratch import materialize

# Output column values, in schema order.
Columns = Sequence[np.ndarray | pa.Array | pa.ChunkedArray | list]

TABLE_BYTES = 2 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, within: str | None = None) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, within)
    finally:
        conf.set(_SHUFFLE_CLEANUP, original_value)


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def prepare_task_input(
    df: DataFrame, added_ddl: str, *inputs: str | Column
) -> tuple[DataFrame, StructType]:
    """Prepare a DataFrame for a task that reads `inputs` and adds the columns declared in `added_ddl`.

    Returns the task's input DataFrame and its output schema. Passthrough columns get numbered aliases
    to avoid name collisions. One that is also an input becomes a placeholder, so it is not sent twice.
    """
    added_schema = StructType.fromDDL(added_ddl)
    replaced_names = {name.lower() for name in added_schema.names}
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in replaced_names
    ]
    input_names = [name for name in inputs if isinstance(name, str)]
    passthrough_columns = (
        (
            F.lit(True).alias(f"_{index}_{name}")
            if name in input_names
            else named(name).alias(f"_{index}")
        )
        for index, name in enumerate(field.name for field in passthrough_fields)
    )
    return (
        df.select(*inputs, *passthrough_columns),
        StructType([*passthrough_fields, *added_schema]).toNullable(),
    )


def carried(table: pa.Table) -> list[pa.ChunkedArray]:
    """Return the passthrough columns set up by `prepare_task_input`."""
    return [
        table[re.sub(r"^_\d+_", "", name)]
        for name in table.column_names
        if name.startswith("_")
    ]


def add_columns(
    df: DataFrame,
    func: Callable[[pa.Table], Columns],
    added_ddl: str,
    *inputs: str | Column,
) -> DataFrame:
    """Add the columns that `func` computes from Arrow tables of `inputs`, without a shuffle."""
    input_df, schema = prepare_task_input(df, added_ddl, *inputs)
    return map_tables(input_df, lambda table: [*carried(table), *func(table)], schema)


def map_tables(
    df: DataFrame, func: Callable[[pa.Table], Columns], schema: str | StructType
) -> DataFrame:
    """Map `func` over a DataFrame in Arrow tables of a few megabytes each."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_size(batches, TABLE_BYTES):
            yield from as_table(func(table), output_schema).to_batches()

    return df.mapInArrow(map_partition, schema)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into non-empty tables of about `target_bytes`. Oversized rows are not split."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = arrays.sizes_to_offsets(_estimate_row_bytes(batch))
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch[start:end])
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def as_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from `columns`, casting each to its type in `schema`."""
    typed_columns = [
        (
            values.cast(options=pc.CastOptions(field.type, allow_invalid_utf8=True))
            if isinstance(values, pa.Array | pa.ChunkedArray)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.Table.from_arrays(typed_columns, schema=schema)


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), 16, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        else:
            sizes += column.nbytes // max(len(batch), 1)
    return sizes
