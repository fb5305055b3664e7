"""Helpers for comparing a job's output with its DuckDB reference query."""

import math
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.sources.raw import SCHEMAS, raw_path
from tillhouse.sql_twins import render_query


def run_reference_query(source_dir: str, query_name: str) -> pa.Table:
    """Run the named DuckDB reference query against the raw tables in `source_dir`."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                raw_path(source_dir.removeprefix("file:"), table)
            ).create_view(table)
        return connection.sql(render_query(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match in any order, including duplicates. Only floats use a tolerance."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert sorted(tables[0].column_names) == sorted(tables[1].column_names)
    fields = sorted(
        tables[0].schema, key=lambda field: pa.types.is_floating(field.type)
    )
    names = [field.name for field in fields]
    actual_rows, expected_rows = (_sorted_rows(table.select(names)) for table in tables)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            n: (a, b)
            for n, a, b in zip(names, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = (
        [_to_naive_utc(value) for value in row.values()] for row in table.to_pylist()
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b
