"""Build small raw tables from Python rows. Omitted fields default to null."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.models.warehouse import Warehouse
from tillhouse.sources.raw import SCHEMAS, raw_path

Rows = Sequence[Mapping]


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_raw_df(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    """Create an in-memory DataFrame with the schema of the given raw table."""
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def shop(spark: SparkSession, **tables: Rows) -> Warehouse:
    """Create a warehouse backed by in-memory raw tables. Omitted tables are empty."""
    return Warehouse.of(
        {name: create_raw_df(spark, name, tables.get(name, [])) for name in SCHEMAS}
    )


def write_source(source_dir: Path, **tables: Rows) -> str:
    """Write the raw tables as Parquet and return the directory path. Omitted tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), raw_path(str(source_dir), name)
        )
    return str(source_dir)


def make_order_line(
    order: str, sku: str | None = "TEE-M", name: str | None = "Tee - M", **overrides
) -> dict:
    """Build a raw order line, defaulting to one unit at 10.00."""
    return {
        "name": order,
        "lineitem_sku": sku,
        "lineitem_name": name,
        "lineitem_quantity": "1",
        "lineitem_price": "10.00",
        "created_at": "2024-01-05 12:00:00 +0000",
        **overrides,
    }


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def _to_arrow_table(table: str, rows: Rows) -> pa.Table:
    unknown_fields = {field for row in rows for field in row} - set(
        SCHEMAS[table].names
    )
    assert not unknown_fields, f"{table} has no fields {unknown_fields}"
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
