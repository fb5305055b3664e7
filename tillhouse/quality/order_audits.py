"""Audits of the order export for consistency across the lines of each order."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import subtract_amounts, null_to_zero
from tillhouse.functions.parsing import parse_integer
from tillhouse.functions.text import is_not_blank, normalized
from tillhouse.models.orders import ORDER_LEVEL_FIELDS
from tillhouse.models.warehouse import Warehouse
from tillhouse.registry import job

SUBTOTAL_TOLERANCE = Decimal("0.01")

_CONSISTENCY_STATUSES = ("missing", "partial", "complete", "conflicting")


def measure_field_consistency(lines: DataFrame) -> DataFrame:
    """Count the orders in which each order-level field is missing, partial, complete or conflicting."""
    column_types = dict(lines.dtypes)
    cleaned_lines = lines.withColumns(
        {
            field: F.when(is_not_blank(field), F.col(field))
            for field in ORDER_LEVEL_FIELDS
            if column_types[field] == "string"
        }
    )
    consistency_by_order = cleaned_lines.groupBy("order_number").agg(
        *map(_classify_consistency, ORDER_LEVEL_FIELDS)
    )
    placeholder_rows = lines.sparkSession.range(1).select(
        F.explode(F.lit(list(ORDER_LEVEL_FIELDS))), F.lit(None)
    )
    return (
        consistency_by_order.unpivot(
            [], list(ORDER_LEVEL_FIELDS), "field_name", "agreement"
        )
        .union(placeholder_rows)
        .groupBy("field_name")
        .agg(
            *(
                F.count_if(F.col("agreement") == status).alias(f"orders_{status}")
                for status in _CONSISTENCY_STATUSES
            )
        )
    )


def _classify_consistency(field: str) -> Column:
    return F.expr(f"""CASE WHEN count({field}) = 0 THEN 'missing'
                 WHEN min({field}) < max({field}) THEN 'conflicting'
                 WHEN count({field}) < count(*) THEN 'partial'
                 ELSE 'complete' END AS {field}""")


def find_inconsistent_order_ids(lines: DataFrame) -> DataFrame:
    """Find orders whose lines have different platform IDs, treating null as a distinct value."""
    id_counts = lines.groupBy(
        "order_number", F.col("shopify_order_id").alias("id")
    ).count()
    return (
        id_counts.groupBy("order_number")
        .agg(
            F.count("*").alias("fragment_count"),
            F.count("id").alias("distinct_ids"),
            F.sum(F.when(F.isnull("id"), F.col("count")).otherwise(0)).alias(
                "lines_without_id"
            ),
            F.sum("count").alias("line_count"),
            F.min("id").alias("lowest_id"),
            F.max("id").alias("kept_id"),
        )
        .filter(F.col("fragment_count") >= 2)
    )


def find_duplicate_order_skus(raw_orders: DataFrame) -> DataFrame:
    """Find SKUs that appear on multiple rows of an order, and count the exact duplicate rows.

    Rows are compared by their SHA-256 digest, so only 32 bytes are shuffled instead of the full row.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*raw_orders.columns)), 256))
    counts_by_digest = (
        raw_orders.filter(is_not_blank("lineitem_sku"))
        .groupBy(
            F.col("name").alias("order_number"),
            normalized("lineitem_sku").alias("normalized_sku"),
            digest,
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum(parse_integer("lineitem_quantity")).alias("units"),
        )
    )
    return (
        counts_by_digest.groupBy("order_number", "normalized_sku")
        .agg(
            F.sum("rows").alias("line_count"),
            F.sum(F.col("rows") - 1).alias("exact_repeats"),
            F.sum("units").alias("units"),
        )
        .filter(F.col("line_count") >= 2)
    )


def find_unreconciled_subtotals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders whose gross line revenue minus the order discount does not match the subtotal."""
    line_totals = lines.groupBy("order_number").agg(
        F.sum("gross_item_revenue").alias("line_gross"),
        F.count_if(F.isnull("gross_item_revenue")).alias("unpriced_lines"),
    )
    difference = subtract_amounts(
        subtract_amounts("line_gross", null_to_zero("order_discount_amount")),
        "order_subtotal",
    )
    return (
        orders.join(line_totals, "order_number", "left")
        .select(
            "order_number",
            "line_gross",
            "order_discount_amount",
            "order_subtotal",
            difference.alias("difference"),
            null_to_zero("unpriced_lines").alias("unpriced_lines"),
        )
        .filter(F.isnull("difference") | (F.abs("difference") > SUBTOTAL_TOLERANCE))
    )


@job
def order_field_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Measure order field consistency across lines, showing how often the roll-up resolves a conflict."""
    return measure_field_consistency(Warehouse.open(spark, location)["stg_order_items"])


@job
def order_id_fragments(spark: SparkSession, location: str) -> DataFrame:
    """Find orders that would be split if the platform ID were part of the order key."""
    return find_inconsistent_order_ids(
        Warehouse.open(spark, location)["stg_order_items"]
    )


@job
def repeated_sku_lines(spark: SparkSession, location: str) -> DataFrame:
    """Find SKUs repeated within an order, distinguishing exact duplicates from separate lines."""
    return find_duplicate_order_skus(Warehouse.open(spark, location)["shopify_orders"])


@job
def order_subtotal_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each order's subtotal with its lines to detect duplicate, missing or unparseable lines."""
    warehouse = Warehouse.open(spark, location)
    return find_unreconciled_subtotals(
        warehouse["fct_orders"], warehouse["priced_lines"]
    )
