"""Incremental merges of re-exports into the stored marts between full refreshes.

Each merge accepts any number of exports, in any order, and writes only the changed rows in one atomic
upsert. Merges are therefore idempotent and safe to rerun after an interruption. Staging tables are
merged along with the marts, so the two layers can still be reconciled.

An aggregate table is written before its source table, using the source's pending changes. Once the
source is updated, there is no way to tell which aggregates its old rows contributed to.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.products import with_generic_skus_metadata
from tillhouse.functions.text import is_not_blank
from tillhouse.models.customers import build_customer_dimension, aggregate_order_history
from tillhouse.models.definitions import FAMILY_VIEW_MARTS
from tillhouse.models.families import assign_families, family_dimension
from tillhouse.models.orders import line_fact, order_fact, roll_up_orders
from tillhouse.models.products import (
    LINE_ATTRIBUTES,
    extract_product_observations,
    resolve_products,
)
from tillhouse.models.staging import type_accounts, type_order_lines
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import semi_join, anti_join, lookup_join
from tillhouse.operators.shuffles import semi_join_wide
from tillhouse.plans.landing import land_later_export
from tillhouse.plans.refresh import MARTS, STAGING_MODELS, build_models, summarize
from tillhouse.registry import job
from tillhouse.session import run_in_parallel
from tillhouse.sources import files
from tillhouse.sources.csv_exports import REEXPORT_TABLES
from tillhouse.sources.scratch import materialize

_PRODUCTS = "dim_products_historical"
_FAMILIES = "dim_product_families"
_ACCOUNT_VERSION_COLUMNS = ("customer_id", "exported_at")


def get_latest_export_rows(
    exports: DataFrame, key: str, applied_exports: DataFrame | None = None
) -> DataFrame:
    """Return all raw rows of each key's latest export, if it is newer than those already applied.

    `applied_exports` has two columns: the key and the export timestamp.
    """
    latest_versions = exports.groupBy(key).agg(
        F.max("exported_at").alias("exported_at")
    )
    if applied_exports is not None:
        latest_versions = _filter_newer_rows(latest_versions, key, applied_exports)
    return semi_join(exports, materialize(latest_versions), [key, "exported_at"])


def stage_latest_lines(exports: DataFrame) -> DataFrame:
    """Stage the lines of each order's latest export, materialized once for all downstream tables."""
    latest_versions = exports.groupBy("name").agg(
        F.max("exported_at").alias("exported_at")
    )
    return materialize(
        type_order_lines(
            semi_join_wide(exports, latest_versions, latest_versions.columns),
            "exported_at",
        )
    )


def merge_orders(
    warehouse: Warehouse, exports: DataFrame, lines: DataFrame | None = None
) -> None:
    """Upsert orders into the order fact, replacing changed orders in full.

    If the customer dimension is stored, order metrics are refreshed for those orders' old and new emails.
    Pass `lines` to reuse the result of `stage_latest_lines(exports)`.
    """
    for name in ("stg_orders", "fct_orders"):
        warehouse.store_missing(name)
    latest_orders = materialize(
        roll_up_orders(
            stage_latest_lines(exports) if lines is None else lines, "exported_at"
        )
    )
    warehouse.table("stg_orders").upsert(
        _filter_unapplied_rows(warehouse, "stg_orders", latest_orders), ["order_number"]
    )
    orders = order_fact(
        _filter_unapplied_rows(warehouse, "fct_orders", latest_orders), "exported_at"
    )
    if warehouse.holds("dim_customers"):
        _refresh_customer_order_metrics(warehouse, orders.drop("exported_at"))
    _upsert(warehouse, "fct_orders", orders, "order_number")


def merge_order_lines(
    warehouse: Warehouse, exports: DataFrame, lines: DataFrame | None = None
) -> None:
    """Replace all lines of each changed order, since individual lines have no merge key.

    If the product dimension is stored, it is merged first to preserve referential integrity.
    Pass `lines` to reuse the result of `stage_latest_lines(exports)`.
    """
    for name in ("stg_order_items", "fct_order_items"):
        warehouse.store_missing(name)
    if warehouse.holds(_PRODUCTS):
        merge_products(warehouse, exports)
    latest_lines = stage_latest_lines(exports) if lines is None else lines
    staging_updates, mart_updates = (
        _filter_unapplied_rows(warehouse, name, latest_lines)
        for name in ("stg_order_items", "fct_order_items")
    )
    warehouse.table("stg_order_items").upsert(staging_updates, ["order_number"])
    fact_lines = line_fact(
        mart_updates, "exported_at", generic_skus=warehouse.generic_skus
    )
    _upsert(warehouse, "fct_order_items", fact_lines, "order_number")


def merge_customers(
    warehouse: Warehouse, exports: DataFrame, orders: DataFrame
) -> None:
    """Upsert accounts with metrics from their current email's `orders`, and soft-delete those without an email.

    Accounts are matched on their raw `customer_id`. A deleted account remains as a tombstone, so that
    an older export cannot reinsert it.
    """
    for name in ("stg_customers", "dim_customers"):
        warehouse.store_missing(name)
    latest_accounts = materialize(
        type_accounts(
            get_latest_export_rows(exports, "customer_id").distinct(),
            *_ACCOUNT_VERSION_COLUMNS,
        )
    )
    staging_updates, mart_updates = (
        _filter_unapplied_rows(warehouse, name, latest_accounts, "customer_id")
        for name in ("stg_customers", "dim_customers")
    )
    warehouse.table("stg_customers").upsert(staging_updates, ["customer_id"])
    _upsert_accounts(warehouse, mart_updates, orders)


def merge_products(warehouse: Warehouse, exports: DataFrame) -> None:
    """Insert products from new order lines, and update non-catalog products from more recent lines.

    Each stored product summarizes the lines processed so far, so those are not reread. If the family
    dimension is stored, the old and new families of these products are refreshed.
    """
    warehouse.store_missing(_PRODUCTS)
    observations = materialize(
        extract_product_observations(type_order_lines(exports), warehouse.generic_skus)
    )
    existing_products = materialize(
        semi_join_wide(warehouse.with_hidden(_PRODUCTS), observations, ["product_key"])
    )
    prior_observations = existing_products.filter("seen_in_orders").select(
        "product_key", "last_sold_at", *LINE_ATTRIBUTES
    )
    products = resolve_products(
        existing_products.filter("in_catalog_export"),
        observations.unionByName(prior_observations),
        wide=True,
    )
    if warehouse.holds(_FAMILIES):
        products = materialize(products)
        _refresh_families(warehouse, products.drop("last_sold_at"))
    _upsert(warehouse, _PRODUCTS, products, "product_key")


def _preview_upsert(
    target_df: DataFrame, updates_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the table as it will be after the upsert, and the old and new rows of the affected keys."""
    merged_df = anti_join(target_df, updates_df, [key]).unionByName(updates_df)
    return merged_df, semi_join(target_df, updates_df, [key]).unionByName(updates_df)


def _refresh_customer_order_metrics(
    warehouse: Warehouse, changed_orders: DataFrame
) -> None:
    orders, affected_orders = _preview_upsert(
        warehouse["fct_orders"], changed_orders, "order_number"
    )
    accounts = warehouse.with_hidden("dim_customers")
    affected_accounts = semi_join(accounts, affected_orders, ["customer_email"])
    _upsert_accounts(
        warehouse,
        materialize(semi_join_wide(accounts, affected_accounts, ["customer_id"])),
        orders,
    )


def _upsert_accounts(
    warehouse: Warehouse, accounts: DataFrame, orders: DataFrame
) -> None:
    order_history = aggregate_order_history(
        semi_join(orders, accounts, ["customer_email"])
    )
    version_cols = (
        name for name in _ACCOUNT_VERSION_COLUMNS if name in accounts.columns
    )
    customer_updates = build_customer_dimension(accounts, order_history, *version_cols)
    warehouse.table("dim_customers").upsert(
        customer_updates, ["customer_id"], removed=~is_not_blank("customer_email")
    )


def _refresh_families(warehouse: Warehouse, changed_products: DataFrame) -> None:
    key = "product_family_key"
    products, affected_products = (
        with_generic_skus_metadata(df, warehouse.generic_skus)
        for df in _preview_upsert(warehouse[_PRODUCTS], changed_products, "product_key")
    )
    affected_families = materialize(
        assign_families(affected_products).select(key).distinct()
    )
    family_members = semi_join(assign_families(products), affected_families, [key])
    family_updates = lookup_join(
        affected_families, family_dimension(family_members), key
    )
    warehouse.table(_FAMILIES).upsert(
        family_updates, [key], removed=F.isnull("product_count")
    )


def _filter_unapplied_rows(
    warehouse: Warehouse, name: str, df: DataFrame, key: str = "order_number"
) -> DataFrame:
    """Return the rows whose export is newer than any applied to the named table for the same key."""
    applied_exports = _read_applied_exports(warehouse, name, key)
    return (
        df
        if applied_exports is None
        else materialize(_filter_newer_rows(df, key, applied_exports))
    )


def _filter_newer_rows(
    df: DataFrame, key: str, applied_exports: DataFrame
) -> DataFrame:
    high_watermarks = (
        applied_exports.toDF(key, "stored")
        .dropna()
        .groupBy(key)
        .agg(F.max("stored").alias("stored"))
    )
    is_newer = F.isnull("stored") | (F.col("exported_at") > F.col("stored"))
    return lookup_join(df, high_watermarks, key).filter(is_newer).drop("stored")


def _read_applied_exports(
    warehouse: Warehouse, name: str, key: str
) -> DataFrame | None:
    target_df = warehouse.table(name).read(with_removed=True)
    return (
        target_df.select(key, "exported_at")
        if "exported_at" in target_df.columns
        else None
    )


def _upsert(warehouse: Warehouse, name: str, updates_df: DataFrame, key: str) -> None:
    warehouse.table(name).upsert(updates_df, [key])
    warehouse.follow_changes(name)


@job
def fct_orders_upsert(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Merge order re-exports into the order fact to capture new orders and refunds."""
    warehouse = Warehouse.create(spark, location, target)
    merge_orders(warehouse, warehouse["order_reexports"])
    return warehouse.with_hidden("fct_orders")


@job
def fct_order_items_upsert(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Merge order re-exports into the line fact to capture added and removed lines."""
    warehouse = Warehouse.create(spark, location, target)
    merge_order_lines(warehouse, warehouse["order_reexports"])
    return warehouse.with_hidden("fct_order_items")


@job
def dim_customers_upsert(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Merge customer re-exports into the customer dimension, including email changes.

    Order metrics for changed accounts are computed from the initial order export only.
    """
    warehouse = Warehouse.create(spark, location, target)
    orders = warehouse.before_merges("stg_order_items", "stg_orders")["stg_orders"]
    merge_customers(warehouse, warehouse["customer_reexports"], orders)
    return warehouse.with_hidden("dim_customers").drop("exported_at")


@job
def dim_products_historical_merge(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Merge products from order re-exports into the historical product dimension, and return its main columns."""
    warehouse = Warehouse.create(spark, location, target)
    merge_products(warehouse, warehouse["order_reexports"])
    return warehouse["dim_products_historical"].select(
        "product_key",
        "normalized_sku",
        "normalized_product_name",
        "sku",
        "product_name",
        "handle",
        "vendor",
        "tags",
        "price",
        "in_catalog_export",
        "seen_in_orders",
        "source_type",
    )


@job
def warehouse_incremental_refresh(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    inbox: str | None = None,
    exported_at: datetime | None = None,
) -> DataFrame:
    """Merge re-exports into all four affected marts, and return a summary of those marts.

    Reads the raw re-export tables or, if `inbox` is set, the CSV files exported at `exported_at` in its
    `orders` and `customers` subfolders, either of which may be absent. Lines are merged after their
    products and orders, so referential integrity holds even if the run is interrupted.
    """
    if bool(inbox) != bool(exported_at):
        raise ValueError("an inbox and the time of its export must be given together")
    if inbox and not files.exists(spark, inbox):
        raise FileNotFoundError(inbox)
    warehouse = Warehouse.create(spark, location, target)
    exports = {
        export_type: (
            land_later_export(
                warehouse, export_type, f"{inbox}/{export_type}", exported_at
            )
            if inbox
            else warehouse[name]
        )
        for export_type, name in REEXPORT_TABLES.items()
    }
    build_models(
        warehouse,
        [name for name in (*STAGING_MODELS, *MARTS) if not warehouse.holds(name)],
    )
    lines = stage_latest_lines(exports["orders"])
    merge_orders(warehouse, exports["orders"], lines)
    merges = {
        "lines": lambda: merge_order_lines(warehouse, exports["orders"], lines),
        "customers": lambda: merge_customers(
            warehouse, exports["customers"], warehouse["fct_orders"]
        ),
    }
    run_in_parallel(spark, lambda name: merges[name](), merges)
    return summarize(warehouse, ("dim_customers", *FAMILY_VIEW_MARTS))
