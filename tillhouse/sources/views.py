"""Persistent catalog views. They outlive the session but must be defined in SQL."""

import threading
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.sources import files
from tillhouse.sources.tables import TOMBSTONE_COLUMN, Table

_PUBLISH_LOCK = threading.Lock()


def publish_views(spark: SparkSession, queries: Mapping[str, str]) -> None:
    """Create or alter views in the current database, in order. Existing views stay available throughout."""
    with _PUBLISH_LOCK:
        for name, query in queries.items():
            command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
            spark.sql(f"{command} VIEW {name} AS {query}")


def render_select_list(df: DataFrame, *columns: Column) -> str:
    """Render named column expressions, resolved against `df`, as a SQL select list."""
    plan = df.select(*columns)._jdf.queryExecution().analyzed()
    return ", ".join(
        plan.expressions().apply(index).sql() for index in range(len(columns))
    )


def table_sql(table: Table, excluded_columns: Sequence[str] = ()) -> str:
    """Build a SQL query that reads the table's current snapshot."""
    spark, version = table.spark, table.published()
    columns = ", ".join(
        f"`{name}`" for name in version.struct.names if name not in excluded_columns
    )
    base_path, *change_paths = (
        files.qualify_path(spark, f"{table.path}/{folder}")
        for folder in version.folders
    )
    if not change_paths or not version.key:
        return " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.`{path}`"
            for path in (base_path, *change_paths)
        )

    def render_change_set(index: int, path: str) -> str:
        tombstone_expr = (
            TOMBSTONE_COLUMN
            if TOMBSTONE_COLUMN in spark.read.parquet(path).columns
            else "false"
        )
        return f"SELECT {columns}, {tombstone_expr} AS {TOMBSTONE_COLUMN}, {index} AS _set FROM parquet.`{path}`"

    join_condition = " AND ".join(
        f"stored.`{key}` <=> newest.`{key}`" for key in version.key
    )
    return f"""
        WITH changes AS ({" UNION ALL ".join(render_change_set(*item) for item in enumerate(change_paths))}),
        newest AS (SELECT {", ".join(version.key)}, max(_set) AS _set FROM changes GROUP BY ALL)
        SELECT {columns} FROM parquet.`{base_path}` stored ANTI JOIN newest ON {join_condition}
        UNION ALL
        SELECT {columns} FROM changes stored SEMI JOIN newest ON {join_condition} AND stored._set = newest._set
        WHERE {TOMBSTONE_COLUMN} IS NOT TRUE
    """
