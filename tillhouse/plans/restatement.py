"""Incremental restatement of the monthly family report after late orders, edits and cancellations.

Only affected months are recomputed: the old and new months of each changed order, and months with
sales of a product reassigned to another family. A single changed line can reassign an ambiguous key.
Two small state tables track the order versions and family mappings reflected in the report. They are
written last, so an interrupted restatement can safely be rerun.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month, utc_date
from tillhouse.functions.money import null_to_zero
from tillhouse.functions.products import is_vague_key, with_generic_skus_metadata
from tillhouse.models.definitions import FAMILY_VIEW_MARTS
from tillhouse.models.families import assign_families, find_ambiguous_products
from tillhouse.models.orders import price_lines, roll_up_orders, sold_lines
from tillhouse.models.products import historical_products
from tillhouse.models.staging import type_order_lines
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.plans.merges import get_latest_export_rows
from tillhouse.plans.refresh import compute_input_fingerprints
from tillhouse.registry import job
from tillhouse.reports.products import (
    compute_monthly_family_revenue,
    with_previous_month,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table

_REPORT_GRAIN = ("order_month", "product_family_key")
_ORDER_KEY = ["order_number"]
_HEADER_COLUMNS = ("order_number", "created_at_ts", "cancelled_at_ts", "customer_email")
_LINE_COLUMNS = (
    *_HEADER_COLUMNS,
    "product_key",
    "sku",
    "product_name",
    "vendor",
    "tags",
    "quantity",
    "gross_item_revenue",
)
_PRODUCTS_TABLE = "dim_products_historical"


def restate_report(warehouse: Warehouse) -> DataFrame:
    """Apply re-exported orders to the report and return the changes. Create the report first if missing."""
    report, order_state, family_state = (
        warehouse.table(name, "analysis")
        for name in (
            "product_revenue_monthly_by_family",
            "restated_orders",
            "restated_vague_families",
        )
    )
    fingerprint = compute_input_fingerprints(warehouse, [_PRODUCTS_TABLE])[
        _PRODUCTS_TABLE
    ]
    reexported_lines = type_order_lines(
        get_latest_export_rows(warehouse["order_reexports"], "name")
    )
    new_lines = materialize(
        price_lines(reexported_lines, warehouse.generic_skus).select(*_LINE_COLUMNS)
    )
    new_orders = materialize(_build_order_headers(new_lines))
    versions = new_orders.select("order_number", "digest", _order_month())
    if report.version() is None:
        baseline = warehouse.before_merges(
            "stg_order_items", "stg_orders", *FAMILY_VIEW_MARTS
        )
        ambiguous_products = materialize(
            find_ambiguous_products(baseline[_PRODUCTS_TABLE])
        )
        family_state.replace(_map_family_keys(ambiguous_products))
        order_state.replace(versions.limit(0), fingerprint)
        monthly_revenue = compute_monthly_family_revenue(
            baseline["sold_lines"], ambiguous_products
        ).hint("rebalance", "order_month")
        report.replace(monthly_revenue, partition_by=["order_month"])

    lines = anti_join(
        warehouse["priced_lines"].select(*_LINE_COLUMNS), new_orders, _ORDER_KEY
    ).union(new_lines)
    orders = anti_join(
        warehouse["fct_orders"].select(*_HEADER_COLUMNS), new_orders, _ORDER_KEY
    )
    orders = orders.union(new_orders.select(*_HEADER_COLUMNS)).select(
        "*", _order_month()
    )
    ambiguous_products = materialize(_load_ambiguous_products(warehouse, lines))
    if order_state.stamp() == fingerprint:
        months = _find_affected_months(warehouse, order_state.read(), versions)
        reassigned_products = materialize(
            _map_family_keys(ambiguous_products).exceptAll(family_state.read())
        )
        if not reassigned_products.isEmpty():
            reassigned_product_orders = semi_join(
                orders,
                semi_join(lines, reassigned_products, ["product_key"]),
                _ORDER_KEY,
            )
            months = months.union(reassigned_product_orders.select("order_month"))
    else:
        # The raw tables or the key rule changed since the report was built, so recompute every month.
        months = orders.select("order_month").union(report.read().select("order_month"))
    months = materialize(months.distinct())

    affected_orders = materialize(semi_join(orders, months, ["order_month"]))
    sales = sold_lines(semi_join(lines, affected_orders, _ORDER_KEY), affected_orders)
    changes = restate(
        report, months, compute_monthly_family_revenue(sales, ambiguous_products)
    )
    family_state.replace(_map_family_keys(ambiguous_products))
    order_state.replace(versions, fingerprint)
    return changes


def restate(table: Table, months: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Replace the given `months` with the `recomputed` rows and return the changes in units or revenue.

    Also updates `previous_month_revenue` in each following month. Only changed months are written.
    """

    def shift_months(*offsets: int) -> DataFrame:
        month_offsets = months.select(
            "order_month", F.explode(F.lit(list(offsets))).alias("step")
        )
        return month_offsets.select(
            F.add_months("order_month", "step").alias("order_month")
        )

    existing_rows = semi_join(table.read(), shift_months(-1, 0, 1), ["order_month"])
    report = with_previous_month(
        anti_join(existing_rows, months, ["order_month"]).unionByName(recomputed)
    )
    metrics = F.struct(*(name for name in report.columns if name not in _REPORT_GRAIN))
    before_and_after = existing_rows.select(
        *_REPORT_GRAIN, metrics.alias("before")
    ).unionByName(
        report.select(*_REPORT_GRAIN, metrics.alias("after")), allowMissingColumns=True
    )
    comparison = materialize(
        semi_join(before_and_after, shift_months(0, 1), ["order_month"])
        .groupBy(*_REPORT_GRAIN)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    changed_rows = comparison.filter(~F.equal_null("before", "after"))
    updates = semi_join(comparison, changed_rows, ["order_month"]).select(
        *_REPORT_GRAIN, "after.*"
    )
    table.upsert(
        updates.hint("rebalance", "order_month"),
        ["order_month"],
        removed=F.isnull("order_count"),
    )

    changes = changed_rows.select(
        *_REPORT_GRAIN,
        *(
            null_to_zero(f"{snapshot}.{metric}").alias(f"{prefix}_{snapshot}")
            for prefix, metric in (
                ("units", "units_sold"),
                ("revenue", "gross_revenue"),
            )
            for snapshot in ("before", "after")
        ),
    )
    return changes.withColumn(
        "revenue_change", changes.revenue_after - changes.revenue_before
    ).filter(
        (changes.units_before != changes.units_after) | (F.col("revenue_change") != 0)
    )


def _order_month() -> Column:
    return truncate_to_month(utc_date("created_at_ts")).alias("order_month")


def _build_order_headers(lines: DataFrame) -> DataFrame:
    """Aggregate lines into order headers, with a digest that is independent of line ordering."""
    digest = F.sum(
        F.xxhash64(F.to_json(F.struct(*_LINE_COLUMNS)), "created_at_ts").cast(
            "decimal(38,0)"
        )
    )
    return lines.groupBy(*_ORDER_KEY).agg(
        *(F.max(name).alias(name) for name in _HEADER_COLUMNS[1:]),
        digest.alias("digest"),
    )


def _load_ambiguous_products(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    generic_skus = warehouse.generic_skus
    products = historical_products(
        warehouse["dim_products"],
        lines.filter(is_vague_key(generic_skus)),
        generic_skus,
    )
    return find_ambiguous_products(with_generic_skus_metadata(products, generic_skus))


def _map_family_keys(products: DataFrame) -> DataFrame:
    return assign_families(products).select("product_key", "product_family_key")


def _find_affected_months(
    warehouse: Warehouse, applied_versions: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the old and new months of orders whose exported version differs from `applied_versions`."""
    original_lines = semi_join(
        type_order_lines(warehouse["shopify_orders"]),
        anti_join(versions, applied_versions, _ORDER_KEY),
        _ORDER_KEY,
    )
    changed_versions = versions.exceptAll(applied_versions).union(
        applied_versions.exceptAll(versions)
    )
    return changed_versions.select("order_month").union(
        roll_up_orders(original_lines).select(_order_month())
    )


@job
def monthly_family_restatement(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Apply re-exported orders to the stored monthly family report and list the changes."""
    return restate_report(Warehouse.create(spark, location, target))
