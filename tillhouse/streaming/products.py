"""Streaming jobs that track product family revenue and unknown products from raw order rows.

Lookups use a snapshot of the product dimension taken at the start of each run. The jobs load it from
`source`, which may be a built warehouse if an `inbox` is given.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import null_to_zero, add_amounts, round_to_cents
from tillhouse.functions.vocabulary import GENERIC_SKUS
from tillhouse.models.families import find_ambiguous_products, with_family_key
from tillhouse.models.orders import price_lines
from tillhouse.models.staging import type_order_lines
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.skipping import filter_by_covering_ranges, rows_of_keys
from tillhouse.registry import job
from tillhouse.sources.scratch import materialize, temporary_folder
from tillhouse.sources.tables import Table
from tillhouse.streaming.feeds import Feed, upsert_updates

_ENTRY_KEY = ("order_number", "product_family_key")
_TOTALS_KEY = ("order_date", "product_family_key")
_ORDER_STATE_COLUMNS = ("order_date", "is_cancelled")
_MEASURE_COLUMNS = ("line_count", "units_sold", "gross_revenue")


def maintain_daily_revenue(
    raw_orders: DataFrame,
    products: DataFrame,
    ledger: Table,
    daily: Table,
    generic_skus: Sequence[str] = GENERIC_SKUS,
) -> DataStreamWriter:
    """Maintain unrounded totals per day and product family in `daily`.

    A late-arriving line can cancel its whole order or change its date, and streaming aggregations do not
    support retractions. `ledger` therefore records each batch's contribution per order and family. New
    entries are applied as is. An order's contribution is retracted and reapplied only when its entries
    conflict on order date or cancellation status. Each table is stamped with its last committed
    batch ID, which makes retries after a failure idempotent. Ledger writes are sorted by
    order number and totals by date, so each batch can skip unrelated key ranges.
    """
    priced_df = price_lines(type_order_lines(raw_orders), generic_skus)
    lines = with_family_key(priced_df, products).select(
        *_ENTRY_KEY,
        utc_date("created_at_ts").alias("order_date"),
        F.isnotnull("cancelled_at_ts").alias("is_cancelled"),
        F.lit(1).alias("line_count"),
        null_to_zero("quantity").alias("units_sold"),
        null_to_zero("gross_item_revenue").alias("gross_revenue"),
    )
    ledger.create_if_absent(_build_ledger_entries(lines, batch_id=0).schema)
    daily.create_if_absent(_aggregate_totals(lines).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stamp = f"batch {batch_id}"
        if ledger.stamp() != stamp:
            ledger.append(
                _build_ledger_entries(batch_df, batch_id).sortWithinPartitions(
                    "order_number"
                ),
                stamp,
            )
        if daily.stamp() != stamp:
            with temporary_folder(daily.spark, "changes") as folder:
                entries_df = ledger.read()
                new_entries_df = ledger.last_change()
                conflicts_df = materialize(
                    _find_conflicting_orders(
                        filter_by_covering_ranges(
                            entries_df, new_entries_df, "order_number"
                        ),
                        batch_id,
                    ),
                    folder,
                )
                transitions_df = _with_state_transitions(
                    rows_of_keys(entries_df, conflicts_df, ["order_number"]),
                    conflicts_df,
                    batch_id,
                )
                corrections_df = materialize(_compute_deltas(transitions_df), folder)
                deltas_df = (
                    new_entries_df.filter(~new_entries_df.is_cancelled)
                    .select(corrections_df.columns)
                    .union(corrections_df)
                )
                totals_df = _compute_updated_totals(
                    filter_by_covering_ranges(
                        daily.written_rows("write"), deltas_df, "order_date"
                    ),
                    deltas_df,
                )
                sorted_df = totals_df.sortWithinPartitions("order_date")
                daily.upsert(
                    sorted_df,
                    _TOTALS_KEY,
                    removed=totals_df.line_count == 0,
                    stamp=stamp,
                )

    return lines.writeStream.foreachBatch(process_batch)


def _build_ledger_entries(lines: DataFrame, batch_id: int) -> DataFrame:
    """Aggregate a batch's lines into one ledger entry per order and product family."""
    return lines.groupBy(*_ENTRY_KEY).agg(
        *(F.max(name).alias(name) for name in _ORDER_STATE_COLUMNS),
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )


def _find_conflicting_orders(entries_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the batch's orders with conflicting entries, and each order's state `before` and `after` the batch."""
    is_prior_batch = F.col("batch_id") < batch_id

    def aggregate_state(condition: Column) -> Column:
        return F.struct(
            *(
                F.max(F.when(condition, F.col(name))).alias(name)
                for name in _ORDER_STATE_COLUMNS
            )
        )

    def has_multiple_values(column: Column) -> Column:
        return F.min(column) != F.max(column)

    order_date = F.col("order_date")
    has_conflict = (
        has_multiple_values(order_date)
        | has_multiple_values(F.isnull(order_date))
        | has_multiple_values(F.col("is_cancelled"))
    )
    states = entries_df.groupBy("order_number").agg(
        aggregate_state(is_prior_batch).alias("before"),
        aggregate_state(F.lit(True)).alias("after"),
        (F.bool_or(~is_prior_batch) & has_conflict).alias("is_disputed"),
    )
    return states.filter("is_disputed").drop("is_disputed")


def _with_state_transitions(
    entries_df: DataFrame, states: DataFrame, batch_id: int
) -> DataFrame:
    """Return entries whose state changed in the batch, with the applied (`before`) and current (`after`) state."""
    applied_state = F.when(F.col("batch_id") < batch_id, F.col("before")).otherwise(
        F.struct(*_ORDER_STATE_COLUMNS)
    )
    return (
        lookup_join(entries_df, states, "order_number")
        .withColumn("before", applied_state)
        .filter(~F.equal_null("before", "after"))
    )


def _compute_deltas(entries_df: DataFrame) -> DataFrame:
    """Emit a negative delta for each entry's old date and a positive one for its new date, skipping cancelled states."""

    def build_delta(state: Column, apply_sign: Callable[[str], Column]) -> Column:
        measures = (apply_sign(name).alias(name) for name in _MEASURE_COLUMNS)
        return F.when(
            ~state.is_cancelled,
            F.struct(state.order_date.alias("order_date"), *measures),
        )

    deltas = F.array(
        build_delta(F.col("before"), F.negative),
        build_delta(F.col("after"), F.positive),
    )
    return entries_df.select("product_family_key", F.inline(deltas)).filter(
        F.isnotnull("line_count")
    )


def _aggregate_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*_TOTALS_KEY).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
    )


def _compute_updated_totals(stored_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Compute updated totals for each date and product family with deltas, in a single shuffle.

    Deltas are added to each key's stored total from the latest `write`. Tombstoned totals are all zeros.
    """
    is_delta = F.isnull("write")

    def compute_total(name: str) -> Column:
        current_total = null_to_zero(F.max_by(name, "write"))
        delta = F.sum(F.when(is_delta, F.col(name)))
        return (
            add_amounts(current_total, delta)
            if name == "gross_revenue"
            else current_total + delta
        ).alias(name)

    grouped = stored_df.unionByName(deltas_df, allowMissingColumns=True).groupBy(
        *_TOTALS_KEY
    )
    totals_df = grouped.agg(
        *map(compute_total, _MEASURE_COLUMNS), F.bool_or(is_delta).alias("is_changed")
    )
    return totals_df.filter("is_changed").drop("is_changed")


def maintain_unknown_products(
    exports: DataFrame,
    products: DataFrame,
    table: Table,
    generic_skus: Sequence[str] = GENERIC_SKUS,
) -> DataStreamWriter:
    """Maintain one row per sold product key that is missing from the product dimension.

    Lines are aggregated before the anti join, so a hot key is looked up only once per batch.
    """
    sales_df = (
        price_lines(type_order_lines(exports, "exported_at"), generic_skus)
        .filter(F.isnotnull("product_key"))
        .groupBy("product_key")
        .agg(
            F.min("product_name").alias("example_name"),
            F.count("*").alias("line_count"),
            F.min("exported_at").alias("first_exported_at"),
            F.min("created_at_ts").alias("first_sold_at"),
        )
    )
    return upsert_updates(
        sales_df.join(products, "product_key", "left_anti"), table, ["product_key"]
    )


@job
def stream_daily_family_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain daily units and revenue per product family, retracting orders that are later cancelled."""
    warehouse = Warehouse.open(spark, source)
    feed = Feed(spark, "shopify_orders", target)
    products = warehouse["dim_products_historical"]
    daily = feed.table("daily_family_revenue")
    consumer = partial(
        maintain_daily_revenue,
        products=materialize(find_ambiguous_products(products)),
        ledger=feed.table("order_family_ledger"),
        daily=daily,
        generic_skus=warehouse.generic_skus,
    )
    feed.consume(consumer, source, inbox)
    return daily.read().withColumn("gross_revenue", round_to_cents("gross_revenue"))


@job
def stream_uncatalogued_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Detect products in incoming order exports that are missing from the historical product dimension."""
    warehouse = Warehouse.open(spark, source)
    feed = Feed(spark, "order_reexports", target)
    unknown_products = feed.table("uncatalogued_products")
    consumer = partial(
        maintain_unknown_products,
        products=materialize(
            warehouse["dim_products_historical"].select("product_key")
        ),
        table=unknown_products,
        generic_skus=warehouse.generic_skus,
    )
    feed.consume(consumer, source, inbox)
    return unknown_products.read()
