"""Catalog version history (SCD Type 2) and change detection between exports."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models.catalog import deduplicate_variants
from tillhouse.models.staging import type_variants
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import number_rows_globally
from tillhouse.sources.raw import PRODUCT_FIELDS, SNAPSHOT_FIELDS

# Export time of the current catalog, hardcoded because the export has no timestamp.
CATALOG_EXPORTED_AT = datetime(2026, 1, 1, tzinfo=timezone.utc)

_TRACKED_COLUMNS = ("price", "cost_per_item", "status")


def catalog_versions(
    raw_products: DataFrame,
    raw_snapshots: DataFrame,
    exported_at: datetime = CATALOG_EXPORTED_AT,
) -> DataFrame:
    """Return one row per run of consecutive exports in which a SKU's price, cost and status were unchanged.

    A version ends at the next export in which the SKU changed or was absent, and a SKU that
    reappears starts a new version. After deduplication a SKU has one row per export, which
    bounds the size of its window partitions.
    """
    current_export_time = F.lit(exported_at).alias("exported_at")
    exports = raw_products.select("*", current_export_time).unionByName(
        _align_to_export_schema(raw_snapshots)
    )
    sku_states = deduplicate_variants(
        type_variants(exports, "exported_at"), "exported_at"
    ).select(
        "sku",
        "exported_at",
        "price",
        "cost_per_item",
        F.lower("status").alias("status"),
    )
    export_times = raw_snapshots.select("exported_at").union(
        exports.sparkSession.range(1).select(current_export_time)
    )
    next_export_agg = {"next_exported_at": (F.min, F.col("exported_at"))}
    export_sequence = number_rows_globally(
        export_times.distinct(), [F.desc("exported_at")], "age", next_export_agg
    )

    # Gaps and islands: age minus row number is constant over consecutive exports, so it identifies the run.
    state_window = Window.partitionBy("sku", *_TRACKED_COLUMNS).orderBy("age")
    return (
        lookup_join(sku_states, export_sequence, "exported_at")
        .withColumn("run", F.col("age") - F.row_number().over(state_window))
        .groupBy("sku", *_TRACKED_COLUMNS, "run")
        .agg(
            F.min("exported_at").alias("valid_from"),
            F.min_by("next_exported_at", "age").alias("valid_to"),
        )
        .select(
            "sku",
            "valid_from",
            "valid_to",
            *_TRACKED_COLUMNS,
            F.isnull("valid_to").alias("is_current"),
        )
    )


def detect_catalog_changes(
    raw_products: DataFrame, raw_snapshots: DataFrame
) -> DataFrame:
    """Return the SKUs added, deleted or repriced between the latest snapshot and the current catalog."""
    latest_snapshot_time = raw_snapshots.agg(F.max("exported_at")).scalar()
    latest_snapshot = _align_to_export_schema(
        raw_snapshots.filter(F.col("exported_at") == latest_snapshot_time)
    )
    old_prices = _select_sku_prices(latest_snapshot, "old")
    new_prices = _select_sku_prices(raw_products, "new")
    change_type = (
        F.when(F.isnull("in_old"), "added")
        .when(F.isnull("in_new"), "deleted")
        .when(~F.equal_null("old_price", "new_price"), "repriced")
    )
    return (
        old_prices.join(new_prices, "sku", "full")
        .select(
            "sku",
            change_type.alias("change_type"),
            F.coalesce("new_handle", "old_handle").alias("handle"),
            "old_price",
            "new_price",
        )
        .filter(F.isnotnull("change_type"))
    )


def _align_to_export_schema(raw_snapshots: DataFrame) -> DataFrame:
    missing_columns = (name for name in PRODUCT_FIELDS if name not in SNAPSHOT_FIELDS)
    return raw_snapshots.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )


def _select_sku_prices(export: DataFrame, side: str) -> DataFrame:
    return deduplicate_variants(type_variants(export)).select(
        "sku",
        F.lit(True).alias(f"in_{side}"),
        F.col("handle").alias(f"{side}_handle"),
        F.col("price").alias(f"{side}_price"),
    )
