"""Streaming jobs that build order lines, orders and order states from raw order rows.

The jobs consume the files in `inbox` and store their checkpoint and output in `target`. If no
inbox is given, they replay a raw table from `source`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.models.orders import order_aggregates
from tillhouse.models.staging import type_order_lines
from tillhouse.operators.ordering import first_per_key
from tillhouse.operators.skipping import rows_of_keys
from tillhouse.registry import job
from tillhouse.sources.raw import SCHEMAS
from tillhouse.sources.tables import Table
from tillhouse.streaming.feeds import Feed, upsert_updates

ROLLUP_COLUMNS = (
    "shopify_order_id",
    "customer_email",
    "created_at_ts",
    "cancelled_at_ts",
    "financial_status",
    "order_total",
    "refunded_amount",
)
STATE_COLUMNS = (
    "financial_status",
    "fulfillment_status",
    "cancelled_at_ts",
    "order_total",
    "refunded_amount",
)


def append_typed_lines(exports: DataFrame, path: str) -> DataStreamWriter:
    """Append typed order lines to a Parquet sink, whose commit log guarantees exactly-once writes."""
    return (
        type_order_lines(exports, "exported_at")
        .writeStream.format("parquet")
        .option("path", path)
    )


def maintain_order_rollup(raw_orders: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain one row per order. The cost of a batch scales with batch size, not table size."""
    lines_df = type_order_lines(raw_orders)
    orders_df = lines_df.groupBy("order_number").agg(*order_aggregates(ROLLUP_COLUMNS))
    return upsert_updates(orders_df, table, ["order_number"])


def maintain_order_states(
    exports: DataFrame, versions: Table, states: Table
) -> DataStreamWriter:
    """Maintain the latest version of each order in `states`.

    A row is appended to `versions` whenever lines arrive for a version; deduplication keeps the row with
    the most lines. Writes are sorted by order number so each batch can skip unrelated key ranges.
    """
    version_key = ["order_number", "exported_at"]
    lines_df = type_order_lines(exports, "exported_at")
    rollup_df = lines_df.groupBy(*version_key).agg(*order_aggregates(STATE_COLUMNS))
    versions.create_if_absent(rollup_df.schema)
    states.create_if_absent(get_latest_order_states(rollup_df).schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        versions.append(batch_df.sortWithinPartitions("order_number"))
        affected_df = rows_of_keys(
            versions.read(), versions.last_change(), ["order_number"]
        )
        deduplicated_df = first_per_key(
            affected_df, version_key, [F.desc("line_item_count")]
        )
        states.upsert(get_latest_order_states(deduplicated_df), ["order_number"])

    return rollup_df.writeStream.outputMode("update").foreachBatch(process_batch)


def get_latest_order_states(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order, with its export count and first and last export times."""
    value_columns = (*STATE_COLUMNS, "line_item_count")
    return versions.groupBy("order_number").agg(
        F.count("*").alias("export_count"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        *(F.max_by(name, "exported_at").alias(name) for name in value_columns),
    )


@job
def stream_order_items_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Parse incoming order exports into typed lines and append them to staging exactly once."""
    feed = Feed(spark, "order_reexports", target)
    path = f"{feed.folder}/stg_order_items"
    feed.consume(partial(append_typed_lines, path=path), source, inbox)
    empty_df = spark.createDataFrame([], SCHEMAS[feed.raw_table])
    return spark.read.schema(type_order_lines(empty_df, "exported_at").schema).parquet(
        path
    )


@job
def stream_order_rollup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain one row per order as its lines arrive across multiple files."""
    feed = Feed(spark, "shopify_orders", target)
    orders = feed.table("orders")
    feed.consume(partial(maintain_order_rollup, table=orders), source, inbox)
    return orders.read()


@job
def stream_latest_order_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Track each order's latest payment, fulfillment and refund state across overlapping exports."""
    feed = Feed(spark, "order_reexports", target)
    versions = feed.table("order_versions")
    states = feed.table("order_states")
    feed.consume(
        partial(maintain_order_states, versions=versions, states=states), source, inbox
    )
    return states.read()
