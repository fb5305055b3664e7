"""Profitability reports: discounts, refunds and cost of goods by family, and stock cover by product."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    subtract_amounts,
    null_to_zero,
    safe_divide,
    times,
    round_to_cents,
    total_in_cents,
)
from tillhouse.functions.products import SKU_PREFIX
from tillhouse.models.families import with_family_key
from tillhouse.models.orders import sold_lines
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.registry import job

# The last day of sales before the catalog's stock levels were exported.
STOCK_DATE = date(2025, 12, 31)
DEMAND_DAYS = 90


def compute_discounts_by_family(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate line discounts and markdowns from the compare-at price over each family's priced lines."""
    is_marked_down = F.col("compare_at_price") > F.col("lineitem_price")
    markdown = times("quantity", subtract_amounts("compare_at_price", "lineitem_price"))
    return (
        with_family_key(sales.filter(F.isnotnull("gross_item_revenue")), products)
        .groupBy("product_family_key")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("lineitem_discount") > 0).alias("discounted_lines"),
            total_in_cents("gross_item_revenue").alias("gross_revenue"),
            total_in_cents("lineitem_discount").alias("line_discounts"),
            total_in_cents(F.when(is_marked_down, markdown)).alias("markdown_value"),
        )
        .withColumn("discount_rate", safe_divide("line_discounts", "gross_revenue"))
    )


def allocate_refunds_by_family(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Allocate each order's refund to its families in proportion to their positive line revenue."""
    positive_lines = lines.filter(F.col("gross_item_revenue") > 0)
    order_revenues = positive_lines.groupBy("order_number").agg(
        F.sum("gross_item_revenue").alias("order_revenue")
    )
    refunded_share = F.when(
        F.col("refunded_amount") > 0, safe_divide("refunded_amount", "order_revenue")
    )
    orders_with_share = orders.join(order_revenues, "order_number").withColumn(
        "refunded_share", refunded_share
    )
    return (
        with_family_key(
            sold_lines(positive_lines, orders_with_share, "refunded_share"), products
        )
        .groupBy("product_family_key", "order_number", "refunded_share")
        .agg(F.sum("gross_item_revenue").alias("revenue"))
        .groupBy("product_family_key")
        .agg(
            F.count("*").alias("order_count"),
            F.count("refunded_share").alias("refunded_orders"),
            F.sum("revenue").alias("gross_revenue"),
            F.sum(null_to_zero("refunded_share") * F.col("revenue")).alias(
                "allocated_refund"
            ),
        )
        .withColumn("refund_rate", safe_divide("allocated_refund", "gross_revenue"))
    )


def with_unit_cost(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `unit_cost` to each sold line from the catalog version valid at order time.

    If case variants of a SKU overlap in time, the one that sorts first is used. A product has at most
    one version per export and case variant, so its versions are joined as one array to avoid fan-out.
    """
    version = F.struct("sku", "valid_from", "valid_to", "cost_per_item")
    cost_histories = versions.groupBy(
        F.concat(F.lit(SKU_PREFIX), F.lower("sku")).alias("product_key")
    ).agg(F.sort_array(F.collect_list(version)).alias("versions"))
    ordered_at = F.col("created_at_ts")

    def is_valid_at_order_time(candidate: Column) -> Column:
        not_expired = candidate.valid_to.isNull() | (ordered_at < candidate.valid_to)
        return (candidate.valid_from <= ordered_at) & not_expired

    unit_cost = F.get(F.filter("versions", is_valid_at_order_time), 0)["cost_per_item"]
    return (
        lookup_join(sales, cost_histories, "product_key")
        .withColumn("unit_cost", unit_cost)
        .drop("versions")
    )


def compute_margins_by_family(
    sales: DataFrame, versions: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute revenue, cost and gross margin per family over priced lines with a known cost."""
    has_cost = F.isnotnull("unit_cost")
    revenue = F.sum(F.when(has_cost, F.col("gross_item_revenue")))
    cost = F.sum(times("quantity", "unit_cost"))
    return (
        with_family_key(
            with_unit_cost(sales.filter(F.isnotnull("gross_item_revenue")), versions),
            products,
        )
        .groupBy("product_family_key")
        .agg(
            F.count_if(has_cost).alias("costed_lines"),
            F.count_if(~has_cost).alias("uncosted_lines"),
            round_to_cents(revenue).alias("costed_revenue"),
            round_to_cents(cost).alias("cost_of_goods"),
            round_to_cents(subtract_amounts(revenue, cost)).alias("gross_margin"),
        )
    )


def compute_stock_cover(
    sales: DataFrame,
    products: DataFrame,
    as_of: date = STOCK_DATE,
    lookback_days: int = DEMAND_DAYS,
) -> DataFrame:
    """Compute days of cover per catalog product from demand over the `lookback_days` ending on `as_of`."""
    is_recent = F.col("order_date").between(as_of - timedelta(lookback_days - 1), as_of)
    demand = sales.groupBy("product_key").agg(
        F.sum(F.when(is_recent, F.col("quantity"))).alias("recent_units"),
        F.max("order_date").alias("last_sold_date"),
    )
    stock = F.col("inventory_quantity")
    recent_units = F.col("recent_units")
    on_hand = F.when(stock < 0, 0).otherwise(stock)
    catalog_products = products.filter(
        F.col("in_catalog_export") & F.isnotnull("product_key")
    )
    return catalog_products.join(demand, "product_key", "left").select(
        "product_key",
        "sku",
        stock,
        null_to_zero(recent_units).alias("recent_units"),
        "last_sold_date",
        F.when(
            recent_units > 0, safe_divide(on_hand * float(lookback_days), recent_units)
        ).alias("days_of_cover"),
        round_to_cents(times(on_hand, "cost_per_item")).alias("stock_value"),
    )


@job
def family_discounts(spark: SparkSession, location: str) -> DataFrame:
    """Report the value of line discounts and markdowns for each family."""
    warehouse = Warehouse.open(spark, location)
    return compute_discounts_by_family(
        warehouse["sold_lines"], warehouse["dim_products_historical"]
    )


@job
def family_refund_allocation(spark: SparkSession, location: str) -> DataFrame:
    """Estimate refunds per family, since the export only records them at the order level."""
    warehouse = Warehouse.open(spark, location)
    lines = warehouse["priced_lines"]
    products = warehouse["dim_products_historical"]
    return allocate_refunds_by_family(lines, warehouse["fct_orders"], products)


@job
def margin_at_time_of_sale(spark: SparkSession, location: str) -> DataFrame:
    """Compute each family's gross margin from the unit costs valid at order time."""
    warehouse = Warehouse.open(spark, location)
    sales = warehouse["sold_lines"]
    products = warehouse["dim_products_historical"]
    return compute_margins_by_family(
        sales, warehouse["catalog_version_history"], products
    )


@job
def assortment_stock_cover(spark: SparkSession, location: str) -> DataFrame:
    """Compare stock with recent demand to identify stockout risks and slow-moving products."""
    warehouse = Warehouse.open(spark, location)
    return compute_stock_cover(
        warehouse["sold_lines"], warehouse["dim_products_historical"]
    )
